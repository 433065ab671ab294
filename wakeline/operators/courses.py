"""Pairwise motion analysis: path crossings, collision courses and heading alignment.

A step here connects one robot's samples at consecutive ticks. Unregistered robots and outlier
readings are included.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    equal_null,
    floor,
    greatest,
    hypot,
    lag,
    least,
    lit,
    try_divide,
    when,
)

from wakeline.functions.geometry import CLOSE_THRESHOLD_CM, length
from wakeline.functions.ticks import shift_tick
from wakeline.operators.steps import with_neighbour
from wakeline.plans.blocks import block_window, drop_padding, with_margin
from wakeline.plans.boxes import Extent, find_overlapping_boxes
from wakeline.sources.tables import SAMPLE_COLUMNS

# An endpoint within this distance of the other step's line counts as touching, not crossing.
CONTACT_TOLERANCE_CM = 1e-9
STEP_CELL_CM = 16.0
COURSE_CELL_CM = 32.0


def path_crossings(samples: DataFrame, within_secs: int = 10) -> DataFrame:
    """Return the intersection of each pair of crossing steps at most ``within_secs`` apart.

    ``gap_secs`` is how much later the second robot passed that point; negative if it came first.
    """
    box = _swept_box(lambda step, axis: step[f"prev_{axis}"], secs=within_secs)
    slot_bits = (2 * within_secs).bit_length()
    pairs = find_overlapping_boxes(
        _build_steps(samples), STEP_CELL_CM, slot_bits, extent=box
    )

    def crossing_fraction(step: Column, line: Column) -> Column:
        """Return the fraction along ``step`` where it crosses the extended ``line``, or null."""
        dx = _displacement(line, "x")
        dy = _displacement(line, "y")
        d0, d1 = (
            try_divide(dx * (y - line.prev_y) - dy * (x - line.prev_x), hypot(dx, dy))
            for x, y in ((step.prev_x, step.prev_y), (step.x_coord, step.y_coord))
        )
        crosses = (least(d0, d1) < -CONTACT_TOLERANCE_CM) & (
            greatest(d0, d1) > CONTACT_TOLERANCE_CM
        )
        return when(crosses, d0 / (d0 - d1))

    a = col("a")
    b = col("b")
    fraction_a = col("share_a")
    crossings = pairs.withColumns(
        {"share_a": crossing_fraction(a, b), "share_b": crossing_fraction(b, a)}
    ).dropna()
    return crossings.select(
        a.robot_id.alias("robot_a"),
        b.robot_id.alias("robot_b"),
        (a.timestamp - 1).alias("time_a"),
        (b.timestamp - 1).alias("time_b"),
        *[
            (a[f"prev_{axis}"] + fraction_a * _displacement(a, axis)).alias(
                f"{axis}_coord"
            )
            for axis in "xy"
        ],
        (b.timestamp - a.timestamp + col("share_b") - fraction_a).alias("gap_secs"),
    )


def collision_courses(
    samples: DataFrame, horizon_secs: int = 5, threshold: float = CLOSE_THRESHOLD_CM
) -> DataFrame:
    """Return each tick at which two separated robots are on course to meet at constant velocity.

    ``secs_to_contact`` is the predicted time to contact. ``contact_time`` is the first tick of
    actual contact within the horizon, or null.
    """

    def extrapolate(step: Column, axis: str, secs: int) -> Column:
        return (
            step[f"{axis}_coord"] + secs * _displacement(step, axis)
            if secs
            else step[f"{axis}_coord"]
        )

    # The boxes start at the current positions, so the same join also finds actual contacts.
    box = _swept_box(
        lambda step, axis: extrapolate(step, axis, horizon_secs), margin=threshold
    )
    cell_cm = max(COURSE_CELL_CM, 4 * threshold)
    pairs = find_overlapping_boxes(
        _build_steps_with_lookahead(samples, horizon_secs), cell_cm, 0, extent=box
    )
    a, b = col("a"), col("b")

    def is_close(dx: Column, dy: Column) -> Column:
        return (F.abs(dx) < threshold) & (F.abs(dy) < threshold)

    def secs_if_close(secs: int) -> Column:
        offset = (
            extrapolate(a, axis, secs) - extrapolate(b, axis, secs) for axis in "xy"
        )
        return when(is_close(*offset), lit(secs).cast("long"))

    # Warnings apply to separated pairs, so only the first tick of a contact can match one.
    were_close = (
        is_close(a.prev_x - b.prev_x, a.prev_y - b.prev_y) & a.sole_prev & b.sole_prev
    )
    is_ongoing_contact = were_close & secs_if_close(0).isNotNull()
    earliest_secs = coalesce(*map(secs_if_close, range(horizon_secs + 1)))
    secs_to_contact = when(is_ongoing_contact, None).otherwise(earliest_secs)
    events = pairs.select(a.timestamp, a.robot_id, b.robot_id, secs_to_contact)
    events = events.toDF("timestamp", "robot_a", "robot_b", "secs_to_contact").dropna()
    return _with_contact_time(events, horizon_secs)


def alignment_by_distance(samples: DataFrame, rings: int = 20) -> DataFrame:
    """Return heading alignment and approach speed of moving robots per 1 cm distance bin (ring).

    ``alignment`` is the mean cosine similarity of their steps, and ``approach_speed`` the mean
    decrease in their distance over the tick. Both are null for a ring with no pairs.
    """
    a, b = col("a"), col("b")
    moving_steps = _build_steps(samples).filter(
        "x_coord != prev_x OR y_coord != prev_y"
    )
    box = _swept_box(lambda step, axis: step[f"{axis}_coord"], margin=rings)

    def heading(step: Column, axis: str) -> Column:
        return _displacement(step, axis) / hypot(
            _displacement(step, "x"), _displacement(step, "y")
        )

    distance = length(a.x_coord - b.x_coord, a.y_coord - b.y_coord)
    cosine = heading(a, "x") * heading(b, "x") + heading(a, "y") * heading(b, "y")
    ring_stats = (
        find_overlapping_boxes(moving_steps, 3.0 * rings, slot_bits=0, extent=box)
        .filter(distance < rings)
        .groupBy(floor(distance).alias("ring"))
        .agg(
            count("*").alias("couples"),
            greatest(least(avg(cosine), lit(1.0)), lit(-1.0)).alias("alignment"),
            avg(length(a.prev_x - b.prev_x, a.prev_y - b.prev_y) - distance).alias(
                "approach_speed"
            ),
        )
    )
    all_rings = samples.sparkSession.range(rings, numPartitions=1).toDF("ring")
    return all_rings.join(ring_stats, "ring", "left").fillna({"couples": 0})


def _build_steps(samples: DataFrame) -> DataFrame:
    """Return samples with a predecessor one tick earlier, adding its ``prev_x`` and ``prev_y``."""
    padded = with_margin(samples.select(*SAMPLE_COLUMNS), before=1)
    steps = drop_padding(with_neighbour(padded, "prev", 1)).filter(
        "timestamp - prev_ts = 1"
    )
    return steps.select(*SAMPLE_COLUMNS, "prev_x", "prev_y")


def _build_steps_with_lookahead(samples: DataFrame, secs: int) -> DataFrame:
    """Return steps, plus other samples up to ``secs`` after one with null ``prev_x``/``prev_y``.

    ``sole_prev`` is false after a tick at which the robot has multiple samples.
    """
    robot_window = block_window("robot_id")
    tick = col("timestamp")
    padded = with_margin(samples.select(*SAMPLE_COLUMNS), before=secs + 1)
    lagged = with_neighbour(padded, "prev", 1).withColumn(
        "older_ts", lag(tick, 2).over(robot_window)
    )
    is_step = tick - col("prev_ts") == 1
    lagged = lagged.withColumn("step_ts", F.max(when(is_step, tick)).over(robot_window))
    within_lookahead = drop_padding(lagged).filter(tick - col("step_ts") <= secs)
    prev_coords = [
        when(is_step, col(name)).alias(name) for name in ("prev_x", "prev_y")
    ]
    has_unique_prev = ~equal_null("older_ts", "prev_ts")
    return within_lookahead.select(
        *SAMPLE_COLUMNS, *prev_coords, has_unique_prev.alias("sole_prev")
    )


def _with_contact_time(events: DataFrame, horizon_secs: int) -> DataFrame:
    """Add to each warning its pair's next contact tick, where ``secs_to_contact`` is 0."""
    tick = col("timestamp")
    secs = col("secs_to_contact")
    reverse_window = Window.partitionBy("robot_a", "robot_b", "block").orderBy(
        tick.desc(), secs.desc()
    )
    padded = with_margin(events, after=horizon_secs)
    with_next_contact = padded.withColumn(
        "next_ts", F.min(when(secs == 0, tick)).over(reverse_window)
    )
    contact_time = when(col("next_ts") - tick <= horizon_secs, col("next_ts"))
    return (
        drop_padding(with_next_contact)
        .filter(secs > 0)
        .select(*events.columns, contact_time.alias("contact_time"))
    )


def _displacement(step: Column, axis: str) -> Column:
    return step[f"{axis}_coord"] - step[f"prev_{axis}"]


def _swept_box(
    get_corner: Callable[[Column, str], Column], margin: float = 0, secs: int = 0
) -> Extent:
    """Build the extent function for the box between a step's endpoint and the given corner.

    The upper bounds are padded by ``margin`` in space and ``secs`` in time.
    """

    def extent(step: Column, axis: str) -> tuple[Column, Column]:
        if axis == "t":
            return step.timestamp, (
                shift_tick(step.timestamp, secs) if secs else step.timestamp
            )
        endpoints = step[f"{axis}_coord"], get_corner(step, axis)
        return least(*endpoints), greatest(*endpoints) + margin

    return extent
