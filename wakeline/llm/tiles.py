"""Compare a group's rows pairwise within tasks, without materialising the pairs.

Each group has host (build-side) rows, which are compared with each other, and guest (probe-side)
rows, which are compared only with hosts. Both are hash-partitioned into shards, and a tile holds
two shards, so a skewed group is split into many tasks of bounded size. Every required pair is
compared in exactly one tile.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    ceil,
    col,
    desc,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

RESULT_BATCH_ROWS = 10_000


@dataclass(frozen=True)
class Tile:
    """A batch in which rows i < j are compared if i < ``hosts`` and j >= ``partners_from``."""

    rows: pa.RecordBatch
    hosts: int
    partners_from: int

    def __getitem__(self, column: str) -> np.ndarray:
        return self.rows[column].to_numpy()


def get_shard_count(size: Column, shard_size: int) -> Column:
    """Return the number of shards needed for ``size``: at least 1, even if ``size`` is null."""
    return greatest(ceil(size / shard_size), lit(1)).cast("int")


def map_tiles(
    rows: DataFrame,
    keys: Sequence[str],
    kernel: Callable[[Tile], Sequence[np.ndarray | pa.Array]],
    schema: str,
) -> DataFrame:
    """Apply ``kernel`` to every tile. The kernel must return one array per column of ``schema``.

    In addition to the integer ``keys``, rows must have a ``node``, an ``is_host`` flag and their
    group's ``host_shards`` and ``guest_shards`` counts.
    """
    tile_keys = [*keys, "first_shard", "second_shard"]
    output_cols = StructType.fromDDL(schema).names

    def process_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer, buffered_rows = [], 0
        for result in map(kernel, _iter_tiles(batches, tile_keys)):
            if len(result[0]):
                buffer.append(pa.record_batch(list(result), names=output_cols))
                buffered_rows += len(result[0])
            if buffered_rows >= RESULT_BATCH_ROWS:
                yield pa.concat_batches(buffer)
                buffer, buffered_rows = [], 0
        if buffer:
            yield pa.concat_batches(buffer)

    tiles = _assign_tiles(rows).repartition(*tile_keys)
    return tiles.sortWithinPartitions(*tile_keys, desc("is_host")).mapInArrow(
        process_partition, schema
    )


def _assign_tiles(rows: DataFrame) -> DataFrame:
    """Replicate each row to every tile that includes its shard.

    Tile (i, i) holds host shard i and the first guest shard. The remaining guest shards are
    numbered after the host shards.
    """
    is_host = col("is_host")
    host_shards = col("host_shards")
    guest_shards = col("guest_shards")
    shard = pmod(
        xxhash64("node"), when(is_host, host_shards).otherwise(guest_shards)
    ).cast("int")
    other_shards = sequence(
        lit(0), when(is_host, host_shards + guest_shards - 2).otherwise(host_shards - 1)
    )
    other_shard = col("other_shard")
    first = when(is_host, least(shard, other_shard)).otherwise(other_shard)
    guest_index = when(shard == 0, other_shard).otherwise(host_shards + shard - 1)
    second = when(is_host, greatest(shard, other_shard)).otherwise(guest_index)
    tile_cols = {
        "first_shard": first,
        "second_shard": second,
        "is_host": is_host & (shard <= other_shard),
    }
    replicated = rows.withColumn("other_shard", explode(other_shards)).withColumns(
        tile_cols
    )
    return replicated.drop("other_shard", "host_shards", "guest_shards")


def _iter_tiles(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[Tile]:
    for (*_, first, second), runs in groupby(
        _iter_key_runs(batches, keys), key=lambda run: run[0]
    ):
        rows = pa.concat_batches([batch for _, batch in runs])
        num_hosts = rows["is_host"].true_count
        if num_hosts:
            yield Tile(rows, num_hosts, 0 if first == second else num_hosts)


def _iter_key_runs(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[tuple]:
    """Yield (key values, batch slice) for each run of equal keys within each sorted batch."""
    for batch in filter(len, batches):
        key_values = np.column_stack([batch[key].to_numpy() for key in keys])
        boundaries = np.flatnonzero((key_values[1:] != key_values[:-1]).any(axis=1)) + 1
        for start, end in pairwise([0, *boundaries.tolist(), len(batch)]):
            yield key_values[start].tolist(), batch[start:end]
