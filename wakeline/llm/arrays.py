"""Small NumPy and Arrow helpers for the kernels that run inside tasks.

Ragged lists are stored as a flat array plus ``offsets``: list i is ``[offsets[i], offsets[i+1])``.
"""

import numpy as np
import pyarrow as pa


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective mix of 64-bit values."""
    mixed = values ^ (values >> np.uint64(30))
    mixed *= np.uint64(0xBF58476D1CE4E5B9)
    mixed ^= mixed >> np.uint64(27)
    mixed *= np.uint64(0x94D049BB133111EB)
    mixed ^= mixed >> np.uint64(31)
    return mixed


def odd_multipliers(count: int) -> np.ndarray:
    """Return pseudo-random odd numbers that are deterministic across processes."""
    return mix64(np.arange(1, count + 1, dtype=np.uint64)) | np.uint64(1)


def lengths_to_offsets(lengths) -> np.ndarray:
    """Convert list lengths to offsets into the flat array."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def enumerate_lists(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each element's list index and its position within that list."""
    list_indices = np.repeat(np.arange(len(lengths)), lengths)
    return (
        list_indices,
        np.arange(len(list_indices)) - lengths_to_offsets(lengths)[list_indices],
    )


def gather_lists(
    offsets: np.ndarray, list_indices: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the flat element indices of the selected lists and their offsets after gathering."""
    lengths = offsets[list_indices + 1] - offsets[list_indices]
    new_offsets = lengths_to_offsets(lengths)
    return (
        np.arange(new_offsets[-1])
        + np.repeat(offsets[list_indices] - new_offsets[:-1], lengths),
        new_offsets,
    )


def list_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each list along the first axis. Empty lists sum to zero."""
    dtype = np.int64 if values.dtype == bool else values.dtype
    sums = np.zeros((len(offsets) - 1, *values.shape[1:]), dtype)
    non_empty = np.flatnonzero(np.diff(offsets))
    sums[non_empty] = np.add.reduceat(values, offsets[non_empty], dtype=dtype)
    return sums


def to_list_array(values, offsets: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array from flat values and offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def matrix_to_list_array(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to an Arrow list array with one list per row."""
    return to_list_array(matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1])


def list_array_to_matrix(column: pa.ListArray) -> np.ndarray:
    """Convert a non-empty Arrow array of equal-length lists to a matrix."""
    return column.flatten().to_numpy().reshape(len(column), -1)


def to_struct_array(**fields) -> pa.StructArray:
    """Combine equal-length columns into an Arrow struct array."""
    return pa.record_batch(fields).to_struct_array()


def release_memory() -> None:
    """Release unused memory to the OS. Allocators otherwise hold it until the process exits."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()
