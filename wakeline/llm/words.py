"""Vectorised tokenisation and word hashing for batches of texts."""

from collections.abc import Callable, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, coalesce, lit, make_valid_utf8

from wakeline.llm.arrays import (
    lengths_to_offsets,
    enumerate_lists,
    list_sums,
    odd_multipliers,
    mix64,
)

# Approximate input size per kernel call, chosen so that its arrays fit in the CPU cache.
CHUNK_BYTES = 1 << 19
SPACE = ord(" ")
# Byte translation tables that lowercase A-Z and map word delimiters to a space.
WHITESPACE_SPLIT_TABLE = bytes(
    SPACE if bytes([b]).isspace() else b for b in range(256)
).lower()
PUNCTUATION_SPLIT_TABLE = bytes(
    b if b > 127 or bytes([b]).isalnum() else SPACE for b in range(256)
).lower()
NON_ASCII_PUNCTUATION = r"[^\p{L}\p{M}\p{N}\x00-\x7f]"
LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def map_texts(
    kernel: Callable[..., pa.Array], result_type: str, *texts: str | Column
) -> Column:
    """Apply ``kernel`` to chunks of rows as an Arrow UDF. Nulls are passed as empty strings."""

    def apply_in_chunks(*columns: pa.Array) -> pa.Array:
        row_bytes = sum(
            pc.binary_length(column).to_numpy().astype(np.int64) for column in columns
        )
        chunk_ids = lengths_to_offsets(row_bytes + 64)[:-1] // CHUNK_BYTES
        bounds = [0, *(np.flatnonzero(np.diff(chunk_ids)) + 1), len(chunk_ids)]
        return pa.concat_arrays(
            [
                kernel(*(column[start:end] for column in columns))
                for start, end in pairwise(bounds)
            ]
        )

    # Marked nondeterministic only to stop the optimiser re-evaluating it in a pushed-down filter.
    udf = arrow_udf(apply_in_chunks, result_type).asNondeterministic()
    return udf(*[make_valid_utf8(coalesce(text, lit(""))) for text in texts])


class Words:
    """The flattened words of a batch of texts. ``bounds`` holds each text's word offsets."""

    def __init__(self, texts: pa.Array, split_table: bytes):
        encoded = encode_utf8(texts)
        self._data = b" ".join([b"", *encoded, b" " * 8]).translate(split_table)
        in_word = np.frombuffer(self._data, np.uint8) != SPACE
        boundaries = np.flatnonzero(in_word[1:] != in_word[:-1]) + 1
        self._starts = boundaries[::2].copy()
        self.lengths = boundaries[1::2] - self._starts
        self.bounds = np.searchsorted(
            self._starts, lengths_to_offsets([len(text) + 1 for text in encoded])
        )
        self.counts = np.diff(self.bounds)

    @classmethod
    def between_blanks(cls, texts: pa.Array) -> "Words":
        """Tokenise on ASCII whitespace, lowercasing only A-Z."""
        return cls(texts, WHITESPACE_SPLIT_TABLE)

    @classmethod
    def alphanumeric(cls, texts: pa.Array) -> "Words":
        """Tokenise into lowercase runs of Unicode letters, marks and digits."""
        normalised = pc.replace_substring_regex(
            pc.utf8_lower(texts), NON_ASCII_PUNCTUATION, " "
        )
        return cls(normalised, PUNCTUATION_SPLIT_TABLE)

    def owners(self) -> np.ndarray:
        """Return the index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def beginnings(self, size: int) -> np.ndarray:
        """Return each word's prefix of up to ``size`` bytes (at most eight) as an integer."""
        return (
            self._eights()[self._starts]
            & LOW_BYTE_MASKS[np.minimum(self.lengths, size)]
        )

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, computed over all of its bytes."""
        hashes = mix64(self.beginnings(8)) + self.lengths.view(np.uint64)
        long_words = np.flatnonzero(self.lengths > 8)
        extra_block_counts = (self.lengths[long_words] - 1) // 8
        long_word_idx, block_idx = enumerate_lists(extra_block_counts)
        word_idx = long_words[long_word_idx]
        byte_offsets = 8 * block_idx + 8
        blocks = self._eights()[self._starts[word_idx] + byte_offsets]
        blocks &= LOW_BYTE_MASKS[np.minimum(self.lengths[word_idx] - byte_offsets, 8)]
        blocks = mix64(mix64(blocks) + byte_offsets.view(np.uint64))
        hashes[long_words] += list_sums(blocks, lengths_to_offsets(extra_block_counts))
        return mix64(hashes)

    def spaced_hashes(
        self, pad_width: int, pad_value: int = 0
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the hashes padded on both sides of every text, and each text's start offset."""
        padded = np.insert(self.hashes(), np.repeat(self.bounds, pad_width), pad_value)
        return padded, self.bounds[:-1] + pad_width * np.arange(1, len(self.bounds))

    def _eights(self) -> np.ndarray:
        """Return a sliding uint64 view of the buffer, with one element per byte offset."""
        return np.ndarray(len(self._data) - 7, "<u8", self._data, strides=(1,))


def encode_utf8(texts: pa.Array) -> list[bytes]:
    """Return each text as UTF-8 bytes."""
    return texts.cast(pa.large_binary()).to_pylist()


def hash_skipgrams(hashes: np.ndarray, offsets: Sequence[int]) -> np.ndarray:
    """Hash the skip-gram at each position, given its word ``offsets`` in ascending order."""
    count = max(len(hashes) - offsets[-1], 0)
    multipliers = odd_multipliers(offsets[-1] + 1)
    combined = np.zeros(count, np.uint64)
    for offset in offsets:
        combined += hashes[offset : offset + count] * multipliers[offset]
    return combined


def deduplicate_per_text(
    hashes: np.ndarray,
    text_indices: np.ndarray,
    num_texts: int,
    max_occurrences: int = 1,
) -> tuple[np.ndarray, np.ndarray]:
    """Truncate hashes to 32 bits and keep at most ``max_occurrences`` of each per text.

    Return the hashes grouped by text, and the group offsets.
    """
    shift = np.uint64(32)
    keys = np.sort(text_indices.view(np.uint64) << shift | hashes >> shift)
    keys = limit_duplicates(keys, max_occurrences)
    boundary_keys = np.arange(num_texts + 1, dtype=np.uint64) << shift
    return keys.astype(np.uint32).view(np.int32), np.searchsorted(keys, boundary_keys)


def limit_duplicates(sorted_values: np.ndarray, max_occurrences: int = 1) -> np.ndarray:
    """Keep at most ``max_occurrences`` of each value in a sorted array."""
    keep_mask = np.ones(len(sorted_values), bool)
    keep_mask[max_occurrences:] = (
        sorted_values[max_occurrences:] != sorted_values[:-max_occurrences]
    )
    return sorted_values[keep_mask]
