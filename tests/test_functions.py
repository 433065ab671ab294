"""Tests that compare column expressions with Python's own parsing and formatting."""

import csv
import io
import math
import random

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, transform

from tests.support.frames import make_df, collect_rows
from wakeline.functions import csv_fields, ticks
from wakeline.functions.speed import slow_flag, speed_text


def evaluate(spark, data_type, values, expression):
    df = make_df(spark, f"value {data_type}", [(value,) for value in values])
    return [result for (result,) in collect_rows(df.select(expression(col("value"))))]


def test_speed_text_matches_python_formatting(spark):
    rng = random.Random(1)
    midpoints = [(n + 0.5) / 10_000 for n in range(0, 30_000, 7)]
    adjacent_floats = [
        math.nextafter(midpoint, target) for midpoint in midpoints for target in (0, 9)
    ]
    edge_cases = [
        0.0,
        0.03125,
        0.09375,
        0.99995,
        0.999951,
        5e-324,
        2.0**53 + 2,
        123456789.00005,
    ]
    speeds = (
        midpoints
        + adjacent_floats
        + edge_cases
        + [rng.lognormvariate(0, 6) for _ in range(2000)]
    )
    assert evaluate(spark, "double", speeds, speed_text) == [
        f"{speed:.4f}" for speed in speeds
    ]


def test_slow_flag_applies_strict_threshold_to_unrounded_speed(spark):
    speeds = [0.19996, 0.2, 0.0, None]
    assert evaluate(spark, "double", speeds, slow_flag) == ["Yes", "No", "Yes", "N/A"]


def test_integer_parsing(spark):
    valid = {" +07\t": 7, "-9223372036854775808": -(2**63), "0" * 30 + "5": 5}
    invalid = ["", "4.0", "1e1", "9223372036854775808", "1 2", "+", "1L", "5\n"]
    parsed = evaluate(spark, "string", [*valid, *invalid], csv_fields.to_integer)
    assert parsed == [*valid.values()] + [None] * len(invalid)


def test_float_parsing(spark):
    valid = {"5.": 5.0, " .5 ": 0.5, "-1E+2\t": -100.0, "1e-999": 0.0}
    invalid = [
        "",
        ".",
        "nan",
        "Infinity",
        "1e999",
        "1d",
        "1f",
        "0x1p3",
        "1_0",
        "1e",
        "1 cm",
    ]
    parsed = evaluate(spark, "string", [*valid, *invalid], csv_fields.to_real)
    assert parsed == [*valid.values()] + [None] * len(invalid)


@settings(max_examples=15, deadline=None, derandomize=True, database=None)
@given(
    st.lists(
        st.lists(st.text('ab ,"\\\t'), min_size=1, max_size=4), min_size=20, max_size=40
    )
)
def test_csv_fields_round_trip(spark, records):
    buffer = io.StringIO()
    csv.writer(buffer).writerows(records)

    def parse_fields(line):
        return transform(csv_fields.split_fields(line, 3), csv_fields.unquote)

    expected = [record if len(record) == 3 else None for record in records]
    assert (
        evaluate(spark, "string", buffer.getvalue().splitlines(), parse_fields)
        == expected
    )


def test_tick_functions_handle_negative_and_boundary_values(spark):
    df = make_df(spark, "tick bigint", [(-1,), (0,), (ticks.MAX_TICK,)])
    columns = (
        ticks.tick_to_block("tick"),
        ticks.period_start("tick", 60),
        ticks.shift_tick("tick", 60),
    )
    assert collect_rows(df.select(*columns)) == [
        (-1, -60, 59),
        (0, 0, 60),
        (ticks.MAX_TICK >> ticks.BLOCK_BITS, ticks.MAX_TICK // 60 * 60, ticks.MAX_TICK),
    ]
