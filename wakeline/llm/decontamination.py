"""Detect benchmark passages in training documents, even with some words substituted.

A spaced seed (Ma, Tromp and Li, 2002) hashes the words at a mask's 1 positions and ignores those at
its 0 positions, so it tolerates substitutions there. Both sides are joined on their seeds, and the
context of each hit is compared. A Bloom filter of the benchmark's seeds prefilters the join, so the
corpus is scanned once and only the contexts of likely hits leave their task.
"""

from dataclasses import dataclass
from functools import reduce
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    bit_count,
    broadcast,
    col,
    explode,
    expr,
    inline,
    least,
    length,
    lit,
    shiftright,
    shiftrightunsigned,
    when,
)

from wakeline.llm.arrays import to_list_array, matrix_to_list_array, to_struct_array
from wakeline.llm.documents import document_key, exclude_documents
from wakeline.llm.words import Words, map_texts, hash_skipgrams
from wakeline.plans.joins import fits_broadcast, skew_safe_join
from wakeline.plans.scratch import checkpoint, spool

FILTER_BITS_PER_SEED = 64
MAX_FILTER_BITS = 1 << 28
# Each Bloom filter probe takes its bit index from the seed at one of these bit offsets.
PROBE_SHIFTS = (36, 24, 12, 0)
# Approximate size of a seed row with its context, as a multiple of a narrow row.
SEED_ROW_WEIGHT = 4


@dataclass(frozen=True)
class SeedFamily:
    """Seed masks for overlaps of ``window`` aligned words with up to ``substitutions`` mismatches.

    The masks must be lossless: wherever the substitutions fall, some mask fits into the window
    without a 1 on any of them. This guarantees that no overlap is missed.
    """

    masks: tuple[str, ...] = ("1111111", "1110010111", "10101110011")
    window: int = 13
    substitutions: int = 2

    def __post_init__(self):
        if not all(
            mask[0] == mask[-1] == "1" and len(mask) <= self.window
            for mask in self.masks
        ):
            raise ValueError(
                "A mask must begin and end with 1 and fit into the window."
            )
        if self.lead + self.window > 62:
            raise ValueError("The window is too long for these masks.")
        placements = [
            {shift + offset for offset in offsets}
            for offsets in self.offsets
            for shift in range(self.window - offsets[-1])
        ]
        for substituted in combinations(range(self.window), self.substitutions):
            if not any(placement.isdisjoint(substituted) for placement in placements):
                raise ValueError(f"The masks miss substitutions at {substituted}.")

    @property
    def offsets(self) -> list[list[int]]:
        """The positions of the 1 bits in each mask."""
        return [
            [position for position, bit in enumerate(mask) if bit == "1"]
            for mask in self.masks
        ]

    @property
    def lead(self) -> int:
        """The maximum number of words that can precede a seed within its window."""
        return self.window - min(map(len, self.masks))


def find_benchmark_overlaps(
    documents: DataFrame, benchmark: DataFrame, family: SeedFamily = SeedFamily()
) -> DataFrame:
    """Return one row per overlapping pair of document and benchmark item (item_id, text).

    The columns are ``doc_id``, ``item_id``, the document's ``first_word`` and ``last_word`` that
    match within any overlap (zero-based), and the ``agreeing_words`` count of the best window. Case
    and punctuation are ignored. An item too short to fill a window must appear in full; one shorter
    than every mask is indistinguishable from a chance match and matches nothing.

    Null and empty texts never match, and texts are never truncated. Null ids are reported as is,
    and duplicate rows once. Other columns are ignored. If either input is empty, so is the result.
    """
    overlaps = _find_verified_hits(documents, benchmark, family).groupBy(
        "key", "item_id"
    )
    return overlaps.agg(
        F.min("first_word").alias("first_word"),
        F.max("last_word").alias("last_word"),
        F.max("agreeing_words").alias("agreeing_words"),
    ).select("key.doc_id", "item_id", "first_word", "last_word", "agreeing_words")


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, family: SeedFamily = SeedFamily()
) -> DataFrame:
    """Drop documents matched by ``find_benchmark_overlaps``, leaving all other rows unchanged."""
    contaminated = (
        _find_verified_hits(documents, benchmark, family).select("key").distinct()
    )
    return exclude_documents(documents, checkpoint(contaminated))


def _find_verified_hits(
    documents: DataFrame, benchmark: DataFrame, family: SeedFamily
) -> DataFrame:
    # Pad each side with a different value, so that positions past the end of a text never match.
    items = benchmark.select("item_id", _extract_seeds(family, filler=1).alias("seeds"))
    min_matches = least("words", lit(family.window - family.substitutions))
    benchmark_seeds = checkpoint(
        items.select("item_id", inline("seeds"))
        .select(
            "seed",
            "item_id",
            col("around").alias("expected"),
            min_matches.alias("needed"),
        )
        .distinct()
    )
    count = benchmark_seeds.count()
    candidates = _extract_seeds(
        family, filler=0, among=_build_bloom_filter(benchmark_seeds, count)
    )
    doc_seeds = documents.select(document_key(), candidates.alias("seeds")).select(
        "key", inline("seeds")
    )
    return _verify_hits(_join_seeds(doc_seeds, benchmark_seeds, count), family)


def _join_seeds(
    doc_seeds: DataFrame, benchmark_seeds: DataFrame, count: int
) -> DataFrame:
    """Join on ``seed``, avoiding skew from passages that leaked into very many documents."""
    if fits_broadcast(count * SEED_ROW_WEIGHT):
        return doc_seeds.join(broadcast(benchmark_seeds), "seed")
    return skew_safe_join(spool(doc_seeds), benchmark_seeds, ["seed"], "key")


def _verify_hits(hits: DataFrame, family: SeedFamily) -> DataFrame:
    """Keep the hits inside an overlap. Bit i of ``agree`` is set if context word i matches."""
    positions = range(family.lead + family.window)
    match_mask_sql = " | ".join(
        f"if(around[{i}] = expected[{i}], {1 << i}L, 0L)" for i in positions
    )
    window_mask = (1 << family.window) - 1
    windows = [
        col("agree").bitwiseAND(window_mask << shift)
        for shift in range(family.lead + 1)
    ]
    valid_windows = [
        when(bit_count(bits) >= col("needed"), bits).otherwise(0) for bits in windows
    ]
    overlap_mask = col("shared")
    context_start = col("position") - family.lead
    return (
        hits.withColumn("agree", expr(match_mask_sql))
        .withColumn("agreeing_words", array_max(array(*map(bit_count, windows))))
        # Exploding one value stops the optimizer from inlining its long expression in the filter.
        .withColumn(
            "shared", explode(array(reduce(lambda a, b: a.bitwiseOR(b), valid_windows)))
        )
        .filter(overlap_mask != 0)
        .select(
            "key",
            "item_id",
            (
                context_start + bit_count(overlap_mask.bitwiseAND(-overlap_mask) - 1)
            ).alias("first_word"),
            (context_start + length(F.bin(overlap_mask)) - 1).alias("last_word"),
            "agreeing_words",
        )
    )


def _extract_seeds(
    family: SeedFamily, filler: int, among: Broadcast | None = None
) -> Column:
    """Extract a text's seeds, each with its position, context words and the text's word count."""
    masks = family.offsets
    gap = family.window
    context_offsets = np.arange(-family.lead, family.window)

    def kernel(texts: pa.Array) -> pa.Array:
        words = Words.alphanumeric(texts)
        hashes, starts = words.spaced_hashes(gap, filler)
        results = []
        for offsets in masks:
            seeds = hash_skipgrams(hashes, offsets)
            positions = (
                np.arange(len(seeds))
                if among is None
                else _probe_bloom_filter(seeds, among.value)
            )
            text_indices = np.searchsorted(starts, positions, side="right") - 1
            in_bounds = (text_indices >= 0) & (
                positions + offsets[-1] < (starts + words.counts)[text_indices]
            )
            results.append(
                (
                    text_indices[in_bounds],
                    positions[in_bounds],
                    seeds[positions[in_bounds]],
                )
            )
        columns = [np.concatenate(column) for column in zip(*results)]
        order = np.argsort(columns[0])
        text_indices, positions, seeds = (column[order] for column in columns)
        seed_structs = to_struct_array(
            seed=seeds.view(np.int64),
            position=positions - starts[text_indices],
            around=matrix_to_list_array(
                hashes[positions[:, None] + context_offsets].view(np.int64)
            ),
            words=words.counts[text_indices],
        )
        return to_list_array(
            seed_structs, np.searchsorted(text_indices, np.arange(len(texts) + 1))
        )

    fields = "seed: long, position: long, around: array<long>, words: long"
    return map_texts(kernel, f"array<struct<{fields}>>", "text")


def _build_bloom_filter(benchmark_seeds: DataFrame, count: int) -> Broadcast:
    """Build and broadcast a Bloom filter of the benchmark seeds.

    Its size is capped at ``MAX_FILTER_BITS``; saturation only sends more seeds to the join.
    """
    num_bits = min(
        1 << (FILTER_BITS_PER_SEED * (count + 1)).bit_length(), MAX_FILTER_BITS
    )
    probes = [
        shiftrightunsigned("seed", shift).bitwiseAND(num_bits - 1)
        for shift in PROBE_SHIFTS
    ]
    bitmap_words = (
        benchmark_seeds.select(explode(array(*probes)).alias("slot"))
        .groupBy(shiftright("slot", 6).alias("word"))
        .agg(expr("bit_or(shiftleft(1L, int(slot & 63)))").alias("bits"))
        .toArrow()
    )
    bitmap = np.zeros(num_bits // 64, "<i8")
    bitmap[bitmap_words["word"].to_numpy()] = bitmap_words["bits"].to_numpy()
    return benchmark_seeds.sparkSession.sparkContext.broadcast(bitmap.view(np.uint8))


def _probe_bloom_filter(seeds: np.ndarray, bitmap: np.ndarray) -> np.ndarray:
    """Return the indices of the seeds that the Bloom filter might contain."""
    indices = np.arange(len(seeds))
    for shift in PROBE_SHIFTS:
        slots = (seeds >> np.uint64(shift)).view(np.int64) & (8 * len(bitmap) - 1)
        hits = np.flatnonzero(
            (bitmap[slots >> 3] >> (slots.astype(np.uint8) & 7) & 1).view(bool)
        )
        indices, seeds = indices[hits], seeds[hits]
    return indices
