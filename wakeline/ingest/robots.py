"""Ingestion of the robot list: a headerless CSV of id and name, each of which must be unique.

A line is accepted unless an earlier *accepted* line has the same id or name. Rejected lines do not
reserve their keys, so one result can depend on a chain of earlier ones. Deduplicating by one key
and then the other is therefore incorrect: given ``1,A``, ``2,A`` and ``2,B``, both the first and
the third line must be kept.
"""

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    isnull,
    least,
    lit,
    when,
    xxhash64,
)

from wakeline.functions.csv_fields import to_integer, to_text
from wakeline.ingest.lines import filter_accepted, validate_lines, with_line_numbers
from wakeline.plans.batches import map_groups
from wakeline.plans.components import connected_components
from wakeline.plans.scratch import checkpoint, spool
from wakeline.sources.recording import Lines

FIELD_PARSERS = {"robot_id": to_integer, "name": to_text}
UNIQUE_COLUMNS = ("robot_id", "name")
MAX_TASK_LINES = 200_000


def validate_robot_lines(lines: Lines) -> DataFrame:
    """Validate every line, flag duplicates and checkpoint the result."""
    parsed = checkpoint(validate_lines(with_line_numbers(lines), FIELD_PARSERS))
    accepted = first_claims(filter_accepted(parsed)).select(
        "line_no", lit(True).alias("won")
    )
    reason = coalesce("reason", when(isnull("won"), "duplicate"))
    return checkpoint(
        parsed.join(accepted, "line_no", "left").withColumn("reason", reason)
    )


def robot_rows(checked: DataFrame) -> DataFrame:
    """Return the accepted lines as rows of the robots table."""
    return filter_accepted(checked).select("robot_id", "name")


def first_claims(lines: DataFrame, max_task_lines: int = MAX_TASK_LINES) -> DataFrame:
    """Deduplicate on both unique keys, as a sequential scan in ``line_no`` order would.

    A line that is the first occurrence of both its id and its name is accepted immediately, and
    lines that conflict with it are dropped. This resolves nearly all lines regardless of key skew,
    leaving only chains of conflicts.
    """
    candidates = lines.select("line_no", *UNIQUE_COLUMNS)
    accepted = candidates
    for key in UNIQUE_COLUMNS:
        first_occurrences = candidates.groupBy(key).agg(
            F.min("line_no").alias("line_no")
        )
        accepted = accepted.join(first_occurrences, "line_no", "left_semi")
    accepted = checkpoint(accepted)
    unresolved_groups = _drop_conflicts(candidates, accepted).groupBy(*UNIQUE_COLUMNS)
    unresolved = checkpoint(unresolved_groups.agg(F.min("line_no").alias("line_no")))

    unresolved_count = unresolved.count()
    if unresolved_count == 0:
        return accepted
    if unresolved_count <= max_task_lines:
        return accepted.unionByName(
            _resolve_components(unresolved.withColumn("component", lit(0)))
        )
    return accepted.unionByName(
        _resolve_in_batches(_with_conflict_component(unresolved), max_task_lines)
    )


def _drop_conflicts(claims: DataFrame, accepted: DataFrame) -> DataFrame:
    for key in UNIQUE_COLUMNS:
        claims = claims.join(accepted, key, "left_anti")
    return claims


def _with_conflict_component(claims: DataFrame) -> DataFrame:
    """Add a connected ``component`` id shared by lines whose results may depend on each other.

    A hash collision is harmless: it only assigns two independent components to the same task.
    """
    edges = spool(
        claims.withColumns({"node_a": col("robot_id"), "node_b": xxhash64("name")})
    )
    components = connected_components(edges).withColumnRenamed("node", "robot_id")
    return spool(claims.join(components, "robot_id"))


def _resolve_in_batches(claims: DataFrame, max_task_lines: int) -> DataFrame:
    """Resolve components in parallel, splitting any too large for one task into successive batches."""
    accepted = claims.drop("component").limit(0)
    while not claims.isEmpty():
        component_stats = claims.groupBy("component").agg(
            count("*").alias("lines"), F.min("line_no").alias("first_line")
        )
        rank_upper_bound = least("lines", col("line_no") - col("first_line") + 1)
        batch = claims.join(component_stats, "component").where(
            rank_upper_bound <= max_task_lines
        )
        batch_accepted = spool(_resolve_components(batch))
        accepted = accepted.unionByName(batch_accepted)
        claims = spool(_drop_conflicts(claims, batch_accepted))
    return accepted


def _resolve_components(claims: DataFrame) -> DataFrame:
    schema = "line_no long, robot_id long, name string"
    return map_groups(claims, ["component"], ["line_no"], _accept_in_order, schema)


def _accept_in_order(claims: pd.DataFrame) -> pd.DataFrame:
    used_ids = set()
    used_names = set()
    accepted_indices = []
    for index, (robot_id, name) in enumerate(zip(claims["robot_id"], claims["name"])):
        if robot_id not in used_ids and name not in used_names:
            used_ids.add(robot_id)
            used_names.add(name)
            accepted_indices.append(index)
    return claims.loc[accepted_indices, ["line_no", *UNIQUE_COLUMNS]]
