"""Shingle sets, MinHash LSH bands and odd sketches (Mitzenmacher, Pagh and Pham, 2014).

An odd sketch flips one bit per MinHash value. Shared values cancel in the XOR of two sketches, so
their Hamming distance depends only on the few values that differ. This makes the sketch most
precise at the high similarities that matter here, at one eighth the size of the MinHash signature.
"""

import math
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import expr

from wakeline.llm.arrays import (
    matrix_to_list_array,
    to_struct_array,
    odd_multipliers,
    mix64,
)
from wakeline.llm.words import Words, map_texts, hash_skipgrams, limit_duplicates

NUM_PERMUTATIONS = 256
SKETCH_BITS = 1024
SKETCH_WORDS = SKETCH_BITS // 64
# False negative rates of LSH banding and the sketch filter for a pair exactly at the threshold.
BAND_FALSE_NEGATIVE_RATE = 1e-5
SKETCH_FALSE_NEGATIVE_RATE = 1e-6
SHINGLE_BATCH_SIZE = 512


@dataclass(frozen=True)
class Similarity:
    """Matches texts whose word shingle sets have a Jaccard similarity of at least ``percent``.

    Words are split on ASCII whitespace, with A-Z lowercased. A text with fewer than
    ``shingle_words`` words forms a single shingle. Shingles are compared by their 64-bit hashes.
    """

    shingle_words: int = 5
    percent: int = 80

    def __post_init__(self):
        if self.shingle_words < 1 or not 10 <= self.percent < 100:
            raise ValueError(
                "Shingles need a word or more, and percent must lie from 10 to 99."
            )

    def banding(self) -> tuple[int, int]:
        """Return the LSH parameters (number of bands, rows per band).

        Chooses the longest bands that stay within ``BAND_FALSE_NEGATIVE_RATE``.
        """
        best = None
        for band_size in range(1, NUM_PERMUTATIONS + 1):
            num_bands = math.ceil(
                math.log(BAND_FALSE_NEGATIVE_RATE)
                / math.log1p(-((self.percent / 100) ** band_size))
            )
            if num_bands * band_size > NUM_PERMUTATIONS:
                break
            best = num_bands, band_size
        return best

    def sketch_limit(self) -> int:
        """Return the maximum Hamming distance between the sketches of a candidate pair.

        A pair at the threshold exceeds it with probability at most ``SKETCH_FALSE_NEGATIVE_RATE``.
        """
        set_bit_ratio = np.arange(SKETCH_BITS + 1) / SKETCH_BITS
        match_prob = self.percent / 100

        def apply_bit_flip(probs: np.ndarray) -> np.ndarray:
            return np.roll(probs * (1 - set_bit_ratio), 1) + np.roll(
                probs * set_bit_ratio, -1
            )

        probs = (set_bit_ratio == 0).astype(float)
        for _ in range(NUM_PERMUTATIONS):
            probs = match_prob * probs + (1 - match_prob) * apply_bit_flip(
                apply_bit_flip(probs)
            )
        return int(np.searchsorted(np.cumsum(probs), 1 - SKETCH_FALSE_NEGATIVE_RATE))

    def shingle_sets(self, texts: pa.Array) -> list[np.ndarray]:
        """Return the sorted, distinct shingle hashes of each text."""
        words = Words.between_blanks(texts)
        hashes, starts = words.spaced_hashes(self.shingle_words)
        shingles = mix64(hash_skipgrams(hashes, range(self.shingle_words)))
        counts = np.maximum(words.counts - self.shingle_words + 1, words.counts > 0)
        return [
            limit_duplicates(np.sort(shingles[start:end]))
            for start, end in zip(starts, starts + counts)
        ]

    def reached(self, intersection_size, left_size, right_size):
        """Return whether the given intersection and set sizes meet the Jaccard threshold."""
        return 100 * intersection_size >= self.percent * (
            left_size + right_size - intersection_size
        )

    def signature(self, text: str | Column) -> Column:
        """Return a struct of ``n_shingles``, 128-bit ``fingerprint``, ``bands`` and ``sketch``."""
        num_bands, band_size = self.banding()

        def compute_signatures(texts: pa.Array) -> pa.Array:
            shingle_sets = self.shingle_sets(texts)
            minhashes = _minhash_signatures(shingle_sets)
            band_keys = (
                minhashes[:, : num_bands * band_size]
                .reshape(-1, num_bands, band_size)
                .sum(axis=2)
            )
            return to_struct_array(
                n_shingles=np.array([len(shingles) for shingles in shingle_sets]),
                fingerprint=[_fingerprint(shingles) for shingles in shingle_sets],
                bands=matrix_to_list_array(band_keys.view(np.int64)),
                sketch=matrix_to_list_array(_odd_sketches(minhashes)),
            )

        fields = "n_shingles: long, fingerprint: binary, bands: array<long>, sketch: array<long>"
        return map_texts(compute_signatures, f"struct<{fields}>", text)

    def links(self, left_text: str | Column, right_text: str | Column) -> Column:
        """Return whether two texts match on their full shingle sets. Both must contain words."""

        def compare(left_texts: pa.Array, right_texts: pa.Array) -> pa.Array:
            sizes = [
                (
                    len(np.intersect1d(left, right, assume_unique=True)),
                    len(left),
                    len(right),
                )
                for left, right in zip(
                    self.shingle_sets(left_texts), self.shingle_sets(right_texts)
                )
            ]
            return pa.array(self.reached(*np.transpose(sizes)))

        return map_texts(compare, "boolean", left_text, right_text)


def hamming_distance(left_column: str, right_column: str) -> Column:
    """Return the Hamming distance between two sketch columns."""
    return expr(
        " + ".join(
            f"bit_count({left_column}[{i}] ^ {right_column}[{i}])"
            for i in range(SKETCH_WORDS)
        )
    )


def pairwise_hamming_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the Hamming distance between every pair of rows from two sketch matrices."""
    distances = np.zeros((len(left), len(right)), np.uint16)
    for left_words, right_words in zip(
        left.view(np.uint64).T, right.view(np.uint64).T.copy()
    ):
        distances += np.bitwise_count(left_words[:, None] ^ right_words)
    return distances


def _minhash_signatures(shingle_sets: list[np.ndarray]) -> np.ndarray:
    """Return each set's minimum under each permutation, hashed together with that permutation."""
    multipliers = odd_multipliers(NUM_PERMUTATIONS)
    permutations = multipliers.astype(np.uint32)
    min_values = np.full(
        (len(shingle_sets), NUM_PERMUTATIONS), np.iinfo(np.uint32).max, np.uint32
    )
    for row, shingles in zip(min_values, shingle_sets):
        values = shingles.astype(np.uint32) | np.uint32(1)
        for start, end in pairwise(
            [*range(0, len(values), SHINGLE_BATCH_SIZE), len(values)]
        ):
            np.minimum(
                row, (values[start:end, None] * permutations).min(axis=0), out=row
            )
    return mix64(min_values + multipliers)


def _odd_sketches(minhashes: np.ndarray) -> np.ndarray:
    row_offsets = SKETCH_BITS * np.arange(len(minhashes))
    bit_indices = row_offsets[:, None] + (minhashes % SKETCH_BITS).astype(np.int64)
    flip_counts = np.bincount(
        bit_indices.ravel(), minlength=SKETCH_BITS * len(minhashes)
    )
    return (
        np.packbits(flip_counts.astype(np.uint8) & 1)
        .view(np.int64)
        .reshape(-1, SKETCH_WORDS)
    )


def _fingerprint(shingles: np.ndarray) -> bytes:
    return shingles.sum().tobytes() + mix64(shingles).sum().tobytes()
