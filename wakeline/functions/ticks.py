"""Arithmetic on ticks, which are whole seconds on the clock shared by all robots."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, lit, pmod, shiftright, try_add

MINUTE = 60

# Time-ordered computations are partitioned into blocks of 4096 ticks. A robot has at most one
# sample per tick, which caps each (robot, block) partition at 4096 rows regardless of track length.
BLOCK_BITS = 12
BLOCK_TICKS = 1 << BLOCK_BITS

MIN_TICK = -(1 << 63)
MAX_TICK = (1 << 63) - 1


def tick_to_block(tick: Column | str = "timestamp") -> Column:
    """Return the index of the time block that contains a tick."""
    return shiftright(tick, BLOCK_BITS)


def period_start(tick_col: str, period_ticks: int) -> Column:
    """Floor a tick to a multiple of ``period_ticks``. Negative ticks also round down."""
    return col(tick_col) - pmod(tick_col, lit(period_ticks))


def shift_tick(tick: Column | str, secs: int) -> Column:
    """Shift a tick by ``secs``, clamping to ``MIN_TICK`` or ``MAX_TICK`` on overflow."""
    return coalesce(try_add(tick, lit(secs)), lit(MAX_TICK if secs > 0 else MIN_TICK))
