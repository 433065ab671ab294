"""Weighted PageRank over the robot contact graph."""

from collections.abc import Iterator
from itertools import islice

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    explode,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from wakeline.functions.geometry import CLOSE_THRESHOLD_CM
from wakeline.operators.contacts import compute_contact_totals
from wakeline.operators.proximity import ROBOT_PAIR_KEY
from wakeline.plans.components import symmetrise_edges
from wakeline.plans.joins import skew_safe_join
from wakeline.plans.scratch import checkpoint

STEPS_PER_CHECKPOINT = 6
# Salt a high-degree robot's edges into buckets of at most roughly this size to limit join skew.
PARTNERS_PER_SALT_BUCKET = 100


def compute_contact_rank(
    samples: DataFrame,
    threshold: float = CLOSE_THRESHOLD_CM,
    damping: float = 0.85,
    tolerance: float = 1e-3,
) -> DataFrame:
    """Return the partner count, contact seconds and PageRank of each robot with any contact.

    Scores average 1. The graph is undirected, so the iteration matrix has real eigenvalues, and
    Chebyshev acceleration needs about a third of the usual iterations. Iteration stops when the
    largest residual is at most ``tolerance * (1 - damping)``, which bounds the relative error of
    every score by ``tolerance``.
    """
    if not (0 <= damping < 1 and tolerance > 0):
        raise ValueError(
            "Damping must be from 0 to below 1, and the tolerance positive."
        )
    totals = compute_contact_totals(samples, threshold).select(
        *ROBOT_PAIR_KEY, "close_secs"
    )
    contacts = symmetrise_edges(checkpoint(totals), ROBOT_PAIR_KEY).withColumnsRenamed(
        {"robot_a": "robot_id", "robot_b": "target"}
    )
    robots = contacts.groupBy("robot_id").agg(
        count("*").alias("partners"), F.sum("close_secs").alias("pair_secs")
    )
    num_salts = ceil(col("partners") / PARTNERS_PER_SALT_BUCKET).alias("lanes")
    edge_weight = (col("close_secs") / col("pair_secs")).alias("share")
    # A zero-weight self-loop carries each robot's own state through the same shuffle.
    edges = checkpoint(
        skew_safe_join(contacts, robots, ["robot_id"], "target")
        .select("robot_id", "target", edge_weight, num_salts)
        .union(robots.select("robot_id", "robot_id", lit(0.0), num_salts))
        .withColumn("lane", pmod(xxhash64("target"), "lanes"))
    )

    initial_estimates = dict.fromkeys(["guess", "last_guess"], lit(1.0))
    state = robots.select("robot_id", num_salts).withColumns(initial_estimates)
    weights = _chebyshev_weights(damping)
    residual = float("inf")
    while residual > tolerance * (1 - damping):
        for weight in islice(weights, STEPS_PER_CHECKPOINT):
            state = _update_scores(state, edges, damping, weight)
        state = checkpoint(state)
        residual = (
            state.agg(F.max(F.abs(col("score") - col("last_guess")))).first()[0] or 0.0
        )
    return robots.join(state.select("robot_id", "score"), "robot_id")


def _update_scores(
    state: DataFrame, edges: DataFrame, damping: float, weight: float
) -> DataFrame:
    """Compute ``score`` by one PageRank update and extrapolate the next ``guess`` by ``weight``."""
    is_self_loop = col("robot_id") == col("target")
    state_columns = ("guess", "last_guess", "lanes")
    estimate, prev_estimate, num_salts = (
        F.max(when(is_self_loop, col(name))) for name in state_columns
    )
    score = 1 - damping + damping * F.sum(col("share") * col("guess"))
    salts = explode(sequence(lit(0).cast("long"), col("lanes") - 1))
    salted_state = state.withColumn("lane", salts).drop("lanes")
    return (
        edges.join(salted_state.hint("merge"), ["robot_id", "lane"])
        .groupBy("target")
        .agg(
            score, prev_estimate + weight * (score - prev_estimate), estimate, num_salts
        )
        .toDF("robot_id", "score", "guess", "last_guess", "lanes")
    )


def _chebyshev_weights(spectral_radius: float) -> Iterator[float]:
    """Yield the weights of the Chebyshev semi-iterative method (Golub and Varga, 1961)."""
    yield 1.0
    weight = 2.0
    while True:
        weight = 1 / (1 - spectral_radius * spectral_radius * weight / 4)
        yield weight
