"""Connected components of the robot contact graph, over a whole recording or per tick."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit

from wakeline.functions.geometry import CLOSE_THRESHOLD_CM
from wakeline.operators.extents import bounding_box
from wakeline.operators.proximity import build_contact_links
from wakeline.plans.components import symmetrise_edges, connected_components
from wakeline.plans.joins import with_group_aggregates
from wakeline.plans.scratch import checkpoint

EDGE_RENAMES = {"robot_a": "node_a", "robot_b": "node_b"}


def find_contact_groups(
    samples: DataFrame, threshold: float = CLOSE_THRESHOLD_CM
) -> DataFrame:
    """Assign every robot to a group: its connected component over encounters at any time.

    The group id is its lowest robot id. A robot with no contacts forms a group of one.
    """
    links = build_contact_links(samples, threshold).select(*EDGE_RENAMES).distinct()
    members = checkpoint(
        connected_components(checkpoint(links.withColumnsRenamed(EDGE_RENAMES)))
    )
    group_aggs = F.min("node").alias("lowest_id"), count("*").alias("size")
    members_with_stats = with_group_aggregates(
        members, ["component"], "node", *group_aggs
    )
    return (
        samples.select("robot_id")
        .distinct()
        .join(
            members_with_stats.withColumnRenamed("node", "robot_id"), "robot_id", "left"
        )
        .select(
            "robot_id",
            coalesce("lowest_id", "robot_id").alias("group_id"),
            coalesce("size", lit(1)).alias("group_size"),
        )
    )


def label_cluster_members(links: DataFrame) -> DataFrame:
    """Return each linked ``robot_id``'s ``component`` per tick. Expects checkpointed links."""
    labels = connected_components(
        links.withColumnsRenamed(EDGE_RENAMES), graph="timestamp"
    )
    return labels.withColumnRenamed("node", "robot_id")


def find_tick_clusters(
    samples: DataFrame, threshold: float = CLOSE_THRESHOLD_CM
) -> DataFrame:
    """Return the size and bounding box of each cluster of two or more robots at each tick.

    The cluster id is its lowest robot id.
    """
    links = checkpoint(build_contact_links(samples, threshold))
    endpoints = symmetrise_edges(
        links, ("robot_a", "robot_b"), ("x_coord", "other_x"), ("y_coord", "other_y")
    ).select("timestamp", col("robot_a").alias("robot_id"), "x_coord", "y_coord")
    return (
        endpoints.dropDuplicates(["timestamp", "robot_id"])
        .join(label_cluster_members(links), ["timestamp", "robot_id"])
        .groupBy("timestamp", "component")
        .agg(
            F.min("robot_id").alias("cluster_id"),
            count("*").alias("robot_count"),
            *bounding_box(),
        )
        .drop("component")
    )
