"""Vectorised NumPy processing of many small groups, for the few steps SQL cannot express.

``applyInPandas`` incurs one call per group. Here Spark shuffles and sorts the groups, and each
kernel call receives thousands of complete groups to process with array operations.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

BATCH_ROWS = 200_000


def map_groups(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    kernel: Callable[[pd.DataFrame], pd.DataFrame],
    schema: str,
) -> DataFrame:
    """Apply ``kernel`` to batches of complete groups, sorted by ``keys`` and ``order_by``.

    The caller must bound the group size. Integer columns must not contain nulls.
    """

    def process_partition(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        return map(kernel, rebatch_by_group(frames, keys))

    return (
        df.repartition(*keys)
        .sortWithinPartitions(*keys, *order_by)
        .mapInPandas(process_partition, schema)
    )


def rebatch_by_group(
    frames: Iterable[pd.DataFrame], keys: Sequence[str], batch_rows: int = BATCH_ROWS
) -> Iterator[pd.DataFrame]:
    """Rebatch sorted frames so that every batch ends on a group boundary."""
    buffer, buffered_rows = [], 0
    for frame in frames:
        if buffered_rows + len(frame) >= batch_rows:
            split_idx = np.flatnonzero(flag_group_starts(frame, keys)).max(initial=0)
            if split_idx:
                yield pd.concat([*buffer, frame.iloc[:split_idx]], ignore_index=True)
                buffer = []
                buffered_rows = 0
                frame = frame.iloc[split_idx:]
        buffer.append(frame)
        buffered_rows += len(frame)
    if buffered_rows:
        yield pd.concat(buffer, ignore_index=True)


def flag_group_starts(frame: pd.DataFrame, keys: Sequence[str]) -> np.ndarray:
    """Return a boolean mask marking the first row of each group in a sorted frame."""
    is_start = np.zeros(len(frame), dtype=bool)
    is_start[:1] = True
    for key in keys:
        values = frame[key].to_numpy()
        is_start[1:] |= values[1:] != values[:-1]
    return is_start


def get_group_bounds(is_start: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of the first and last row of each group."""
    start_idx = np.flatnonzero(is_start)
    return start_idx, np.append(start_idx[1:], len(is_start)) - 1
