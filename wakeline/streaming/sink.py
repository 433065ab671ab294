"""A streaming sink that writes each micro-batch to a store exactly once."""

import json
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from wakeline.plans.scratch import temporary_spools
from wakeline.sources.store import Store


class RestartError(ValueError):
    """Raised when a streaming job cannot resume from the existing tables."""


@dataclass(frozen=True)
class StoreSink:
    """Output store and trigger interval of a streaming job. Concurrent jobs need separate stores.

    If ``every`` is set, for example to ``"10 seconds"``, the job runs until stopped. Otherwise it
    processes all available data and terminates.
    """

    store: Store
    every: str | None = None

    def start(
        self,
        name: str,
        stream: DataFrame,
        process_batch: Callable[[DataFrame], object],
        settings: Sequence[object] = (),
    ) -> StreamingQuery:
        """Call ``process_batch`` on each micro-batch in a transaction that also records its id.

        On restart Spark replays the last batch. If already committed, it goes to the noop sink so
        that stateful operators can complete it. Batch ids are only valid for the same checkpoint,
        and stored rows only for the same ``settings``, so a fingerprint of both is recorded too.
        """
        batch_id_key = f"stream:{name}"
        fingerprint_key = f"origin:{name}"
        checkpoint_dir = f"streams/{name}"
        folder = self.store.folder

        def get_query_fingerprint() -> int | None:
            if not folder.exists(f"{checkpoint_dir}/metadata"):
                return None
            query_id = json.loads(folder.read_text(f"{checkpoint_dir}/metadata"))["id"]
            return self.store.fingerprint(settings=[query_id, *settings])

        if self.store.mark(fingerprint_key) not in (None, get_query_fingerprint()):
            raise RestartError(
                f"The tables of '{name}' come from other settings or a lost checkpoint."
                " Start it with a new output."
            )

        def commit_batch(batch: DataFrame, batch_id: int) -> None:
            last_committed_id = self.store.mark(batch_id_key, -1)
            if batch_id < last_committed_id:
                raise RestartError(
                    f"The checkpoint of '{name}' is older than its tables."
                )
            if batch_id == last_committed_id:
                batch.write.format("noop").mode("append").save()
                return
            with temporary_spools(), self.store.transaction():
                process_batch(batch)
                self.store.set_mark(batch_id_key, batch_id)
                self.store.set_mark(fingerprint_key, get_query_fingerprint())

        trigger = (
            {"processingTime": self.every} if self.every else {"availableNow": True}
        )
        return (
            stream.writeStream.outputMode("update")
            .foreachBatch(commit_batch)
            .option("checkpointLocation", folder.path(checkpoint_dir))
            .trigger(**trigger)
            .start()
        )
