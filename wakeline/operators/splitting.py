"""Vectorised top-down splitting of point sequences, shared by hulls and track simplification."""

from collections.abc import Callable

import numpy as np

from wakeline.plans.batches import get_group_bounds

Deviation = Callable[[np.ndarray, np.ndarray, np.ndarray], np.ndarray]


def split_top_down(
    start_mask: np.ndarray, deviation: Deviation, tolerance: float
) -> np.ndarray:
    """Return a mask of rows to keep: each sequence's endpoints and its recursive split points.

    ``start_mask`` flags the first row of each sequence. ``deviation(rows, first, last)`` returns
    each row's deviation from the chord between the enclosing retained rows. Each iteration splits
    every span at its max-deviation row, if that deviation exceeds ``tolerance``.
    """
    first, last = get_group_bounds(start_mask)
    keep_mask = start_mask.copy()
    keep_mask[last] = True
    while (has_interior := last - first > 1).any():
        first = first[has_interior]
        last = last[has_interior]
        sizes = last - first - 1
        offsets = np.cumsum(sizes) - sizes
        span_ids = np.repeat(np.arange(len(sizes)), sizes)
        rows = np.arange(len(span_ids)) + (first + 1 - offsets)[span_ids]

        errors = deviation(rows, first[span_ids], last[span_ids])
        max_errors = np.maximum.reduceat(errors, offsets)
        max_error_rows = np.minimum.reduceat(
            np.where(errors == max_errors[span_ids], rows, len(keep_mask)), offsets
        )
        needs_split = max_errors > tolerance
        pivots = max_error_rows[needs_split]
        keep_mask[pivots] = True
        first = np.append(first[needs_split], pivots)
        last = np.append(pivots, last[needs_split])
    return keep_mask
