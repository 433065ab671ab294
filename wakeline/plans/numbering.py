"""Global row numbers and running totals without a single-partition sort.

Rows are range-partitioned and checkpointed to keep the partition boundaries stable. Each partition
then counts independently, offset by the total of the preceding partitions.
"""

from collections.abc import Sequence
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
)

from wakeline.plans.joins import with_join_hint
from wakeline.plans.scratch import checkpoint

# monotonically_increasing_id() stores a row's index within its partition in the lowest 33 bits.
ROW_INDEX_MASK = (1 << 33) - 1


def with_row_number(
    rows: DataFrame, order_by: Sequence[str], output_col: str
) -> DataFrame:
    """Add a consecutive 1-based row number. ``order_by`` must uniquely identify each row."""
    partitioned = rows.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    indexed = partitioned.withColumn(
        output_col, monotonically_increasing_id().bitwiseAND(ROW_INDEX_MASK)
    )
    with_offsets, _ = _with_partition_offset(indexed, lit(1))
    return with_offsets.select(
        (col("range_start") + col(output_col) + 1).alias(output_col), *rows.columns
    )


def with_group_offset(
    rows: DataFrame, order_by: Sequence[str], output_col: str
) -> DataFrame:
    """Add the number of rows that sort strictly earlier. Only the group counts are sorted."""
    group_sizes = rows.groupBy(*order_by).count().repartitionByRange(*order_by)
    with_offsets, group_count = _with_partition_offset(group_sizes, col("count"))
    running_total = F.sum("count").over(
        Window.partitionBy("range_id").orderBy(*order_by)
    )
    group_offsets = with_offsets.select(
        *order_by, (col("range_start") + running_total - col("count")).alias(output_col)
    )
    return rows.join(with_join_hint(group_offsets, group_count), list(order_by))


def _with_partition_offset(
    partitioned: DataFrame, weight: Column
) -> tuple[DataFrame, int]:
    """Return the rows with their partition ID and starting offset, and the total row count.

    Only one row per partition is collected and broadcast, regardless of data size.
    """
    checkpointed = checkpoint(partitioned.withColumn("range_id", spark_partition_id()))
    totals = checkpointed.groupBy("range_id").agg(
        F.sum(weight).alias("size"), count("*").alias("rows")
    )
    partition_stats = sorted(totals.collect())
    offsets = list(accumulate((row.size for row in partition_stats), initial=0))[:-1]
    lookup = pa.table(
        {
            "range_id": pa.array([row.range_id for row in partition_stats], pa.int32()),
            "range_start": pa.array(offsets, pa.int64()),
        }
    )
    with_offsets = checkpointed.join(
        broadcast(partitioned.sparkSession.createDataFrame(lookup)), "range_id"
    )
    return with_offsets, sum(row.rows for row in partition_stats)
