"""Helpers for writing job results as tables."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from wakeline.plans.scratch import new_scratch_path
from wakeline.sources.folder import Location
from wakeline.sources.store import Store
from wakeline.sources.tables import Table


def open_output_store(spark: SparkSession, output: Location | None) -> Store:
    """Open the store at ``output``, or a new one in the shared scratch folder if no path is given."""
    return Store(spark, output or new_scratch_path(spark, "results"))


def deliver(store: Store, results: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    """Overwrite the named tables in one commit and return their stored contents."""
    with store.transaction():
        return {
            name: store.replace(infer_table(name, df), df)
            for name, df in results.items()
        }


def infer_table(name: str, df: DataFrame) -> Table:
    """Build a table definition from a DataFrame's schema."""
    return Table(name, ", ".join(f"{column} {dtype}" for column, dtype in df.dtypes))
