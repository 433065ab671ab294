"""Planar geometry expressions, in centimetres."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, sqrt

CLOSE_THRESHOLD_CM = 1.0


def squared_length(dx: Column, dy: Column) -> Column:
    """Return the squared Euclidean length of an offset.

    Each component is referenced once, because Spark evaluates a window function once per reference.
    """
    return dx**2 + dy**2


def length(dx: Column, dy: Column) -> Column:
    """Return the Euclidean length of an offset."""
    return sqrt(squared_length(dx, dy))


def distance(x_col: str, y_col: str, other_x_col: str, other_y_col: str) -> Column:
    """Return the Euclidean distance between two positions given by column name."""
    return length(col(x_col) - col(other_x_col), col(y_col) - col(other_y_col))


def is_close(threshold: Column | float = CLOSE_THRESHOLD_CM) -> Column:
    """Check if (x_coord, y_coord) and (other_x, other_y) differ by under ``threshold`` on each axis.

    The area is an open square, not a circle: with threshold 1 an offset of (0.75, 0.75) is close
    and an offset of (1, 0) is not.
    """
    return (F.abs(col("x_coord") - col("other_x")) < threshold) & (
        F.abs(col("y_coord") - col("other_y")) < threshold
    )


def is_finite(value: Column) -> Column:
    """Check if a double is neither infinite nor NaN. Spark orders NaN above infinity."""
    return F.abs(value) < math.inf


def grid_cell(
    cell_size: float,
    prefix: str = "cell",
    x_col: str = "x_coord",
    y_col: str = "y_coord",
) -> list[Column]:
    """Return a position's grid cell indices as columns ``<prefix>_x`` and ``<prefix>_y``."""
    return [
        floor(col(x_col) / cell_size).alias(f"{prefix}_x"),
        floor(col(y_col) / cell_size).alias(f"{prefix}_y"),
    ]
