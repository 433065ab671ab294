"""Fleet-wide queries on contacts, groups and floor occupancy."""

from pyspark.sql import DataFrame, SparkSession

from wakeline.functions.geometry import CLOSE_THRESHOLD_CM
from wakeline.operators import (
    centrality,
    contacts,
    courses,
    floor,
    groups,
    neighbours,
    routes,
    spread,
)
from wakeline.operators.convoys import find_convoys
from wakeline.queries import FIRST_ROBOT
from wakeline.queries.inputs import InputTables


def all_pairs_close_regions(
    spark: SparkSession, data_dir: str, threshold: float = CLOSE_THRESHOLD_CM
) -> DataFrame:
    """Return every contact between any two robots, with its time span and location."""
    return contacts.find_contact_regions(
        InputTables(spark, data_dir).samples, threshold
    )


def all_pairs_close_duration(
    spark: SparkSession, data_dir: str, threshold: float = CLOSE_THRESHOLD_CM
) -> DataFrame:
    """The contact table: for how many seconds each two registered robots were close."""
    inputs = InputTables(spark, data_dir)
    return contacts.build_contact_table(inputs.samples, inputs.robots, threshold)


def contact_exposure(
    spark: SparkSession, data_dir: str, threshold: float = CLOSE_THRESHOLD_CM
) -> DataFrame:
    """Return each robot's contact duration, number of contact partners and top partner."""
    inputs = InputTables(spark, data_dir)
    return contacts.compute_contact_exposure(inputs.samples, inputs.robots, threshold)


def contacts_per_interval(
    spark: SparkSession, data_dir: str, threshold: float = CLOSE_THRESHOLD_CM
) -> DataFrame:
    """Return the fleet's contact count and duration for each target interval."""
    inputs = InputTables(spark, data_dir)
    return contacts.contacts_per_interval(inputs.samples, inputs.intervals, threshold)


def contact_hotspots(
    spark: SparkSession,
    data_dir: str,
    threshold: float = CLOSE_THRESHOLD_CM,
    count: int = 100,
) -> DataFrame:
    """Return the floor cells with the most contact time."""
    return contacts.find_contact_hotspots(
        InputTables(spark, data_dir).samples, threshold, count=count
    )


def speed_during_contact(
    spark: SparkSession, data_dir: str, threshold: float = CLOSE_THRESHOLD_CM
) -> DataFrame:
    """Compare each robot's speed during and outside contacts."""
    return contacts.compute_speed_during_contact(
        InputTables(spark, data_dir).samples, threshold
    )


def contact_groups(
    spark: SparkSession, data_dir: str, threshold: float = CLOSE_THRESHOLD_CM
) -> DataFrame:
    """Return the connected components of the robot contact graph."""
    return groups.find_contact_groups(InputTables(spark, data_dir).samples, threshold)


def tick_clusters(
    spark: SparkSession, data_dir: str, threshold: float = CLOSE_THRESHOLD_CM
) -> DataFrame:
    """Cluster robots by proximity at each tick."""
    return groups.find_tick_clusters(InputTables(spark, data_dir).samples, threshold)


def convoys(
    spark: SparkSession,
    data_dir: str,
    threshold: float = CLOSE_THRESHOLD_CM,
    min_robots: int = 3,
    min_secs: int = 10,
) -> DataFrame:
    """Find sets of robots that stayed in the same cluster for at least ``min_secs``."""
    return find_convoys(
        InputTables(spark, data_dir).samples, threshold, min_robots, min_secs
    )


def message_spread(
    spark: SparkSession,
    data_dir: str,
    source: str = FIRST_ROBOT,
    threshold: float = CLOSE_THRESHOLD_CM,
) -> DataFrame:
    """Return the earliest arrival times of a message relayed from ``source`` through contacts."""
    inputs = InputTables(spark, data_dir)
    return spread.message_spread(inputs.samples, inputs.robots, source, threshold)


def contact_rank(
    spark: SparkSession, data_dir: str, threshold: float = CLOSE_THRESHOLD_CM
) -> DataFrame:
    """Return each robot's centrality in the contact graph."""
    return centrality.compute_contact_rank(
        InputTables(spark, data_dir).samples, threshold
    )


def nearest_neighbours(
    spark: SparkSession, data_dir: str, reach: float = neighbours.SENSING_RADIUS_CM
) -> DataFrame:
    """Return each sample's nearest other robot and its neighbour count within sensing range."""
    return neighbours.find_nearest_neighbours(
        InputTables(spark, data_dir).samples, reach
    )


def path_crossings(
    spark: SparkSession, data_dir: str, within_secs: int = 10
) -> DataFrame:
    """Find where two robots' paths intersect, with the time gap between their crossings."""
    return courses.path_crossings(InputTables(spark, data_dir).samples, within_secs)


def collision_courses(
    spark: SparkSession,
    data_dir: str,
    horizon_secs: int = 5,
    threshold: float = CLOSE_THRESHOLD_CM,
) -> DataFrame:
    """Find robots on a collision course and flag whether a contact followed."""
    return courses.collision_courses(
        InputTables(spark, data_dir).samples, horizon_secs, threshold
    )


def alignment_by_distance(
    spark: SparkSession, data_dir: str, rings: int = 20
) -> DataFrame:
    """Measure heading alignment and convergence between robots by distance band."""
    return courses.alignment_by_distance(InputTables(spark, data_dir).samples, rings)


def fleet_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fleet's centroid, dispersion and heading alignment at each tick."""
    return neighbours.compute_fleet_shape(InputTables(spark, data_dir).samples)


def occupancy_grid(
    spark: SparkSession, data_dir: str, cell_cm: float = floor.CELL_CM
) -> DataFrame:
    """Return the occupancy and robot count of each floor cell."""
    return floor.build_occupancy_grid(InputTables(spark, data_dir).samples, cell_cm)


def cell_flows(
    spark: SparkSession, data_dir: str, cell_cm: float = floor.CELL_CM
) -> DataFrame:
    """Return transition counts and probabilities between floor cells."""
    return floor.compute_cell_flows(InputTables(spark, data_dir).samples, cell_cm)


def approx_busiest_cells(
    spark: SparkSession, data_dir: str, share: float = 0.005
) -> DataFrame:
    """Find the floor cells that contain at least the fraction ``share`` of all samples."""
    return floor.find_busiest_cells(InputTables(spark, data_dir).samples, share)


def dwell_sites(spark: SparkSession, data_dir: str, min_samples: int = 60) -> DataFrame:
    """Find connected floor areas with high dwell time."""
    return floor.find_dwell_sites(
        InputTables(spark, data_dir).samples, min_samples=min_samples
    )


def approx_similar_routes(
    spark: SparkSession, data_dir: str, min_similarity: float = 0.5
) -> DataFrame:
    """Find pairs of robots with spatially similar routes, regardless of timing."""
    return routes.similar_routes(InputTables(spark, data_dir).samples, min_similarity)
