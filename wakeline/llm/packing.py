"""Pack documents into training sequences that each contain the same mixture of sources.

Sources are token queues scheduled by deficit round-robin (Shreedhar and Varghese, 1996). In each
cycle, a queue is credited with its share of one context window, emits as many whole tokens as the
credit covers, and carries the remainder forward as its deficit. The number of tokens emitted after
any cycle can therefore be computed from the queue sizes alone. Each task resumes the same global
schedule, including deficits, at its own documents' offsets, so tokens are assigned to sequences
without being shuffled.
"""

import math
from collections.abc import Iterable, Iterator, Mapping
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_position,
    bit_count,
    coalesce,
    col,
    collect_list,
    concat,
    desc,
    lit,
    make_valid_utf8,
    rpad,
    sort_array,
    struct,
    when,
)

from wakeline.llm.arrays import lengths_to_offsets, release_memory
from wakeline.llm.tokens import Encoder
from wakeline.plans.joins import with_join_hint
from wakeline.plans.scratch import checkpoint, spool

CONTEXT_WINDOW = 4096
MAX_QUEUES = 64
ID_BYTES = 4
DOCUMENTS_PER_CHUNK = 500
# Bytes of text that share one list of distinct words. Larger values are faster but use more memory.
ENCODED_BYTES = 16 << 20
# Prevents floating-point error from flooring an integer credit to the integer below.
ROUNDING_TOLERANCE = 1e-6
PIECE_SCHEMA = "start long, length long, sequence_id long, offset long, ids binary"


class WeightedRoundRobin:
    """A schedule for queues with the given sizes and weights; each cycle emits about one window.

    When a queue is exhausted, its share is redistributed in proportion to the remaining weights.
    """

    def __init__(self, sizes: np.ndarray, weights: np.ndarray, window: int):
        self.sizes = sizes
        self.weights = weights
        self.window = window
        # A queue's credit is weight * level. The level rises faster as queues are exhausted.
        self._levels = np.unique(np.append(sizes / weights, 0))
        self._cycles = (
            np.minimum(sizes, np.outer(self._levels, weights)).sum(axis=1) / window
        )

    def sent(self, queue: np.ndarray, cycles: np.ndarray) -> np.ndarray:
        """Return the number of tokens emitted after ``cycles``: total credit minus the deficit."""
        level = np.interp(cycles, self._cycles, self._levels, right=np.inf)
        credit = level * self.weights[queue] + ROUNDING_TOLERANCE
        return np.minimum(np.floor(credit), self.sizes[queue]).astype(np.int64)

    def locate(
        self, queue: np.ndarray, position: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return a token's output position and the tokens left in its queue's turn, inclusive."""
        level = (position + 1 - ROUNDING_TOLERANCE) / self.weights[queue]
        cycle = np.maximum(
            np.interp(level, self._levels, self._cycles).astype(np.int64) - 1, 0
        )
        while (is_pending := self.sent(queue, cycle + 1) <= position).any():
            cycle += is_pending
        all_queues = np.arange(len(self.sizes))
        turn_start = self.sent(
            all_queues, cycle[:, None] + (all_queues < queue[:, None])
        ).sum(axis=1)
        return (
            turn_start + position - self.sent(queue, cycle),
            self.sent(queue, cycle + 1) - position,
        )


def pack_documents(
    documents: DataFrame,
    tokenizer_file: str | Path,
    eos_id: int,
    window: int = CONTEXT_WINDOW,
    weights: Mapping[str, float] | None = None,
) -> DataFrame:
    """Split documents (doc_id, text, source) into pieces and assign each a sequence and offset.

    Each piece has ``doc_id``, ``source``, ``doc_tokens``, ``start``, ``length``, ``sequence_id``,
    ``offset`` and its token ``ids`` as little-endian 32-bit integers. Every token is in exactly one
    piece, and all sequences except the last are full. Each queue preserves input order.

    Without ``weights``, the target is the corpus's own source mixture, which holds through the last
    sequence, and the ``MAX_QUEUES`` most frequent sources get their own queues. With ``weights``,
    the listed sources do. All other sources, including null, share one additional queue weighted by
    its share of the tokens.

    A null or empty text produces only the EOS token. Long texts span multiple sequences. Null IDs
    are preserved, and duplicate rows are each packed. Other columns are ignored. Empty input
    produces empty output.
    """
    if window < 1 or not all(
        0 < weight < math.inf for weight in (weights or {}).values()
    ):
        raise ValueError("The window and all weights must be positive.")
    sources = sorted(weights) if weights else _get_top_sources(documents)
    tokenized = spool(_tokenize_documents(documents, sources, tokenizer_file, eos_id))

    # One row per input partition and queue keeps the window small, even for the largest source.
    blocks = tokenized.groupBy("queue", "block").agg(
        F.sum("doc_tokens").alias("tokens")
    )
    running_total = F.sum("tokens").over(Window.partitionBy("queue").orderBy("block"))
    blocks = checkpoint(blocks.withColumn("block_start", running_total - col("tokens")))
    tokens_by_queue = dict(blocks.groupBy("queue").agg(F.sum("tokens")).collect())
    sizes = np.array(
        [tokens_by_queue.get(queue, 0) for queue in range(len(sources) + 1)]
    )
    schedule = WeightedRoundRobin(
        sizes, _queue_weights(sizes, sources, weights), window
    )

    with_offsets = tokenized.join(
        with_join_hint(blocks.drop("tokens"), blocks.count()), ["queue", "block"]
    )
    passthrough_schema = tokenized.select(
        "doc_id", "source", "doc_tokens"
    ).schema.toDDL()
    return with_offsets.withColumn(
        "position", col("position") + col("block_start")
    ).mapInArrow(
        lambda batches: (
            _pieces(chunk, schedule)
            for batch in batches
            for chunk in _split_into_chunks(batch)
        ),
        f"{passthrough_schema}, {PIECE_SCHEMA}",
    )


def assemble_sequences(
    pieces: DataFrame, window: int = CONTEXT_WINDOW, pad_id: int = 0
) -> DataFrame:
    """Return one row per ``sequence_id`` with its ``length``, piece ``offsets`` and token ``ids``.

    A short sequence is padded to ``window`` unless its length is a power of two.
    """
    sequences = pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("length"),
        sort_array(collect_list(struct("offset", "ids"))).alias("pieces"),
    )
    concatenated = aggregate("pieces.ids", lit(b""), lambda acc, x: concat(acc, x))
    padded_length = (
        when(bit_count("length") == 1, col("length")).otherwise(window).cast("int")
    )
    token_ids = rpad(
        concatenated, padded_length * ID_BYTES, lit(pad_id.to_bytes(ID_BYTES, "little"))
    )
    offsets = col("pieces.offset").alias("offsets")
    return sequences.select("sequence_id", "length", offsets, token_ids.alias("ids"))


def _get_top_sources(documents: DataFrame) -> list[str]:
    counts = documents.select(_source_column()).dropna().groupBy("source").count()
    top_sources = counts.orderBy(desc("count"), "source").limit(MAX_QUEUES)
    return [row.source for row in top_sources.collect()]


def _source_column() -> Column:
    return col("source").cast("string").alias("source")


def _queue_weights(
    sizes: np.ndarray, sources: list[str], weights: Mapping[str, float] | None
) -> np.ndarray:
    """Return each queue's weight. Queue 0 is shared; empty queues get an unused positive weight."""
    size_weights = np.maximum(sizes, 1).astype(np.float64)
    if not weights:
        return size_weights
    target_weights = np.array([weights[source] for source in sources], np.float64)
    return np.append(
        size_weights[0], target_weights / target_weights.sum() * size_weights[1:].sum()
    )


def _tokenize_documents(
    documents: DataFrame, sources: list[str], tokenizer_file: str | Path, eos_id: int
) -> DataFrame:
    """Return each document's token IDs and its queue ``position`` within its input partition."""
    tokenizer_json = Path(tokenizer_file).read_text("utf-8")
    tokenizer_broadcast = documents.sparkSession.sparkContext.broadcast(tokenizer_json)
    num_queues = len(sources) + 1

    def tokenize(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, queue_offsets = None, [0] * num_queues
        for chunks in chain.from_iterable(map(_split_into_chunk_groups, batches)):
            encoder = encoder or Encoder(tokenizer_broadcast.value, eos_id)
            texts = [chunk["text"] for chunk in chunks]
            for chunk, token_ids in zip(chunks, encoder.encode(texts), strict=True):
                counts = (
                    pc.binary_length(token_ids).to_numpy() // encoder.id_bytes
                ).tolist()
                positions = []
                for queue, count in zip(chunk["queue"].to_pylist(), counts):
                    positions.append(queue_offsets[queue])
                    queue_offsets[queue] += count
                yield (
                    chunk.drop_columns("text")
                    .append_column(
                        "block", pa.repeat(TaskContext.get().partitionId(), len(chunk))
                    )
                    .append_column("doc_tokens", pa.array(counts))
                    .append_column("position", pa.array(positions))
                    .append_column("ids", token_ids)
                )
            release_memory()

    queue = array_position(lit(sources).cast("array<string>"), _source_column())
    df = documents.select(
        "doc_id",
        _source_column(),
        coalesce(queue, lit(0)).alias("queue"),
        make_valid_utf8(coalesce("text", lit(""))).alias("text"),
    )
    passthrough_schema = df.drop("text").schema.toNullable().toDDL()
    token_schema = "block long, doc_tokens long, position long, ids binary"
    return df.mapInArrow(tokenize, f"{passthrough_schema}, {token_schema}")


def _split_into_chunks(batch: pa.RecordBatch) -> list[pa.RecordBatch]:
    return [
        batch.slice(start, DOCUMENTS_PER_CHUNK)
        for start in range(0, len(batch), DOCUMENTS_PER_CHUNK)
    ]


def _split_into_chunk_groups(batch: pa.RecordBatch) -> list[list[pa.RecordBatch]]:
    group_size = max(math.ceil(len(batch) / (batch.nbytes // ENCODED_BYTES + 1)), 1)
    return [
        _split_into_chunks(batch.slice(start, group_size))
        for start in range(0, len(batch), group_size)
    ]


def _pieces(documents: pa.RecordBatch, schedule: WeightedRoundRobin) -> pa.RecordBatch:
    """Split documents at turn and sequence boundaries, one piece per document per iteration."""
    queue, position, token_counts = (
        documents[c].to_numpy() for c in ("queue", "position", "doc_tokens")
    )
    row_idx = np.arange(len(token_counts))
    start = np.zeros_like(token_counts)
    pieces = []
    while len(row_idx):
        output_position, turn_remaining = schedule.locate(
            queue[row_idx], position[row_idx] + start
        )
        window_remaining = schedule.window - output_position % schedule.window
        length = np.minimum(
            token_counts[row_idx] - start, np.minimum(turn_remaining, window_remaining)
        )
        pieces.append(np.stack([row_idx, start, length, output_position]))
        unfinished = start + length < token_counts[row_idx]
        row_idx = row_idx[unfinished]
        start = (start + length)[unfinished]
    pieces = np.concatenate(pieces, axis=1)
    row_idx, start, length, output_position = pieces[
        :, np.argsort(pieces[0], kind="stable")
    ]

    token_bytes = b"".join(documents["ids"].to_pylist())
    token_ids = np.frombuffer(
        token_bytes, f"u{len(token_bytes) // token_counts.sum()}"
    ).astype(f"<u{ID_BYTES}")
    offsets = pa.array(lengths_to_offsets(length) * ID_BYTES, pa.int32()).buffers()[1]
    passthrough = documents.select(["doc_id", "source", "doc_tokens"]).take(row_idx)
    return pa.record_batch(
        {
            **dict(zip(passthrough.column_names, passthrough.columns)),
            "start": start,
            "length": length,
            "sequence_id": output_position // schedule.window,
            "offset": output_position % schedule.window,
            "ids": pa.Array.from_buffers(
                pa.binary(), len(row_idx), [None, offsets, pa.py_buffer(token_ids)]
            ),
        }
    )
