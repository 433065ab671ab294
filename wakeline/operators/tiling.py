"""Grid-based spatial join for finding nearby samples across the fleet.

Samples are joined on tick and square floor tile. A sample within ``reach`` of its tile's upper or
right edge is also replicated across that edge. Any two samples within ``reach`` then share the tile
containing their maximum x and maximum y. Only that tile emits the pair, so no deduplication is
needed.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, explode, floor, greatest, sequence

from wakeline.functions.geometry import is_close
from wakeline.plans.buckets import join_on_buckets
from wakeline.sources.tables import SAMPLE_COLUMNS

TILE_KEY = ["timestamp", "tile_x", "tile_y"]
PAIR_COLUMNS = [
    "timestamp",
    "robot_a",
    "robot_b",
    "x_coord",
    "y_coord",
    "other_x",
    "other_y",
]
SECOND_ROBOT_RENAMES = {
    "robot_id": "robot_b",
    "x_coord": "other_x",
    "y_coord": "other_y",
}


@dataclass(frozen=True)
class Tiling:
    """Tile grid for a spatial join with distance threshold ``reach``.

    Wider tiles need less replication but produce more false positives. At the default width of
    eight times ``reach``, replication adds about 25% more rows.
    """

    reach: float
    reaches_across: int = 8

    def __post_init__(self) -> None:
        if not self.reach > 0:
            raise ValueError(f"The distance limit must be positive, not {self.reach}.")

    def place(self, samples: DataFrame) -> DataFrame:
        """Replicate each sample to every tile in which it could match another sample."""
        for axis in "xy":
            position = col(f"{axis}_coord")
            tiles = sequence(self._tile(position), self._tile(position + self.reach))
            samples = samples.withColumn(f"tile_{axis}", explode(tiles))
        return samples

    def match(
        self, left: DataFrame, right: DataFrame, skewed_buckets: DataFrame | None
    ) -> DataFrame:
        """Join tiled samples whose x and y differ by less than ``reach``, emitting each pair once.

        Extra columns on the right side are passed through.
        """
        extra_cols = [
            name for name in right.columns if name not in (*SAMPLE_COLUMNS, *TILE_KEY)
        ]
        candidates = join_on_buckets(left, right, TILE_KEY, skewed_buckets).select(
            *TILE_KEY,
            col("a.robot_id").alias("robot_a"),
            "a.x_coord",
            "a.y_coord",
            *[
                col(f"b.{name}").alias(alias)
                for name, alias in SECOND_ROBOT_RENAMES.items()
            ],
            *[f"b.{name}" for name in extra_cols],
        )
        is_match = is_close(self.reach)
        for axis in "xy":
            max_coord = greatest(f"{axis}_coord", f"other_{axis}")
            is_match &= self._tile(max_coord) == col(f"tile_{axis}")
        return candidates.filter(is_match).select(*PAIR_COLUMNS, *extra_cols)

    def _tile(self, coordinate: Column) -> Column:
        return floor(coordinate / (self.reach * self.reaches_across))
