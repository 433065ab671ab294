"""Named accessors for the input tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from wakeline.sources import tables
from wakeline.sources.folder import Location
from wakeline.sources.store import Store


class InputTables:
    """Lazily opened input tables. A directory only needs the tables that a query reads."""

    def __init__(self, spark: SparkSession, data_dir: Location):
        self.store = Store(spark, data_dir)

    @property
    def samples(self) -> DataFrame:
        """Trajectory samples, with one position per robot and tick."""
        return self.store.read(tables.TRAJECTORIES)

    @property
    def robots(self) -> DataFrame:
        """The robot registry."""
        return self.store.read(tables.ROBOTS)

    @property
    def intervals(self) -> DataFrame:
        """The labelled target intervals."""
        return self.store.read(tables.TARGET_INTERVALS)

    @property
    def reports(self) -> DataFrame:
        """Raw radio position reports, before validation."""
        return self.store.read(tables.POSITION_REPORTS)

    @property
    def watch_pairs(self) -> DataFrame:
        """The robot pairs that users have selected for comparison."""
        return self.store.read(tables.WATCH_PAIRS)
