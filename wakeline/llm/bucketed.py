"""Parquet folders bucketed by a key, so that joins on that key avoid shuffling their rows.

    rows    the data, in one file per bucket
    layout  the number of ``buckets``

Spark reads bucketing metadata only from its catalog, so the folder is registered as an external
table for the duration of each call. It needs no catalog in between and can be copied as usual.
"""

import math
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from wakeline.sources.folder import Folder

BUCKET_BYTES = 32 << 20


@dataclass(frozen=True)
class BucketedFolder:
    """A Parquet dataset at ``path`` with the given ``schema``, bucketed by the column ``key``."""

    spark: SparkSession
    path: str
    schema: str
    key: str

    def write_distinct(self, df: DataFrame, total_bytes: int) -> None:
        """Deduplicate and write rows with one shuffle. Fails if the folder was already written."""
        min_buckets = self.spark.sparkContext.defaultParallelism
        max_buckets = int(self.spark.conf.get("spark.sql.sources.bucketing.maxBuckets"))
        num_buckets = min(
            max(math.ceil(total_bytes / BUCKET_BYTES), min_buckets), max_buckets
        )
        layout = self.spark.range(1, numPartitions=1).select(
            lit(num_buckets).alias("buckets")
        )
        layout.write.parquet(f"{self.path}/layout")
        with self._in_catalog(num_buckets) as table:
            df.repartition(num_buckets, self.key).distinct().write.insertInto(table)

    def read(self) -> DataFrame:
        """Read the stored rows, exposing their bucketing to the query planner."""
        layout = self.spark.read.schema("buckets int").parquet(f"{self.path}/layout")
        with self._in_catalog(layout.first().buckets) as table:
            return self.spark.table(table)

    @contextmanager
    def _in_catalog(self, num_buckets: int) -> Iterator[str]:
        table = f"bucketed_{uuid.uuid4().hex}"
        self.spark.sql(
            f"CREATE TABLE {table} ({self.schema}) USING parquet OPTIONS (compression 'zstd') "
            f"CLUSTERED BY ({self.key}) INTO {num_buckets} BUCKETS LOCATION :location",
            {"location": Folder(self.spark, f"{self.path}/rows").uri},
        )
        try:
            yield table
        finally:
            self.spark.sql(f"DROP TABLE {table}")
