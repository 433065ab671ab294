"""Classification and formatting of speeds, in centimetres per second."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat_ws,
    floor,
    format_string,
    lpad,
    rint,
    signum,
    when,
)

SLOW_CM_PER_SEC = 0.2
# No robot can exceed this speed, so a faster step indicates an outlier reading.
MAX_SPEED_CM_PER_SEC = 3.0

# Fixed labels used in speed reports.
SLOW = "Yes"
NOT_SLOW = "No"
UNKNOWN = "N/A"
NO_SPEED = "N/A (no movement/data)"


def slow_flag(speed: Column, slow_below: float = SLOW_CM_PER_SEC) -> Column:
    """Return ``Yes`` if the speed is strictly below ``slow_below``, ``N/A`` if null, else ``No``."""
    return (
        when(speed.isNull(), UNKNOWN).when(speed < slow_below, SLOW).otherwise(NOT_SLOW)
    )


def speed_text(speed: Column) -> Column:
    """Format a speed to four decimal places, rounding the double's exact value half to even.

    Spark's own formatting starts from the shortest decimal form of a double and rounds half up,
    which prints 0.03125 as 0.0313 and 0.00015 (stored as 0.000149999...) as 0.0002.
    """
    integer_part = floor(speed)
    decimals = _round_exact_product(speed - integer_part, 10_000)
    carry = (decimals == 10_000).cast("long")
    formatted = concat_ws(".", integer_part + carry, lpad(decimals % 10_000, 4, "0"))
    return (
        when(speed.isNull(), NO_SPEED)
        .when(speed < 2.0**63, formatted)
        .otherwise(format_string("%.4f", speed))
    )


def _round_exact_product(fraction: Column, scale: int) -> Column:
    """Round the exact product of a fraction and a small scale to an integer, half to even.

    Floating-point multiplication can produce a false tie. Splitting the fraction into high and low
    parts with exact products (Dekker, 1971) recovers the rounding error, whose sign breaks the tie.
    """
    product = fraction * scale
    split_product = fraction * (2.0**27 + 1)
    high = split_product - (split_product - fraction)
    rounding_error = (high * scale - product) + (fraction - high) * scale
    tie_breaker = when(product % 1 == 0.5, signum(rounding_error) / 4).otherwise(0.0)
    return rint(product + tie_breaker).cast("long")
