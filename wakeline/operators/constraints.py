"""Constraint validation for the core tables.

The loaders enforce these constraints, but Parquet does not, so externally produced tables should
be validated before analyses rely on them.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    inline,
    isnull,
    lit,
    struct,
    when,
    zeroifnull,
)

from wakeline.functions.geometry import is_finite
from wakeline.functions.nulls import any_null
from wakeline.sources.tables import (
    ROBOTS,
    SAMPLE_KEY,
    TARGET_INTERVALS,
    TRAJECTORIES,
    Table,
)

REQUIRED_COLUMNS_RULE = "required columns"


def audit_constraints(
    samples: DataFrame, robots: DataFrame, intervals: DataFrame
) -> DataFrame:
    """Count violations per table and rule, as the number of rows to remove to satisfy the rule.

    As in SQL, a null violates only the required-columns rule.
    """
    results = [
        _check_not_null(ROBOTS, robots, *ROBOTS.columns),
        _check_unique(ROBOTS, robots, "robot_id"),
        _check_unique(ROBOTS, robots, "name"),
        _check_row_rules(samples, robots),
        _check_unique(TRAJECTORIES, samples, "trajectory_id"),
        _check_unique(TRAJECTORIES, samples, *SAMPLE_KEY),
        _check_not_null(
            TARGET_INTERVALS, intervals, "interval_id", "start_time", "end_time"
        ),
        _check_unique(TARGET_INTERVALS, intervals, "interval_id"),
    ]
    return reduce(DataFrame.unionByName, results)


def _check_row_rules(samples: DataFrame, robots: DataFrame) -> DataFrame:
    """Evaluate the three row-level sample rules in a single scan."""
    has_finite_coords = is_finite(col("x_coord")) & is_finite(col("y_coord"))
    robot_counts = samples.groupBy("robot_id").agg(
        count_if(any_null(*TRAJECTORIES.columns)).alias("incomplete"),
        count_if(~has_finite_coords).alias("not_finite"),
        count("robot_id").alias("owned"),
    )
    registered_ids = robots.select("robot_id", lit(True).alias("registered")).distinct()
    rules = {
        REQUIRED_COLUMNS_RULE: F.sum("incomplete"),
        "finite coordinates": F.sum("not_finite"),
        "registered robot": F.sum(when(isnull("registered"), col("owned"))),
    }
    return _count_violations(
        TRAJECTORIES, robot_counts.join(registered_ids, "robot_id", "left"), rules
    )


def _check_not_null(table: Table, df: DataFrame, *columns: str) -> DataFrame:
    return _count_violations(
        table, df, {REQUIRED_COLUMNS_RULE: count_if(any_null(*columns))}
    )


def _check_unique(table: Table, df: DataFrame, *key: str) -> DataFrame:
    key_counts = df.filter(~any_null(*key)).groupBy(*key).count()
    return _count_violations(
        table, key_counts, {f"unique {', '.join(key)}": F.sum(col("count") - 1)}
    )


def _count_violations(
    table: Table, df: DataFrame, rules: dict[str, Column]
) -> DataFrame:
    rule_structs = [
        struct(lit(rule).alias("rule"), zeroifnull(violations).alias("violations"))
        for rule, violations in rules.items()
    ]
    totals = df.agg(array(*rule_structs).alias("found"))
    return totals.select(lit(table.name).alias("table_name"), inline("found"))
