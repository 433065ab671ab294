"""Bitsets that pack 64 consecutive integers into each word.

``bit_or`` merges bitsets before a shuffle and ``bit_count`` gives their cardinality, so an exact
distinct count of ticks or cells needs up to 64 times fewer rows than with one row per value.
"""

from pyspark.sql import Column
from pyspark.sql.functions import call_function, lit, pmod, shiftright


def word_index(value: Column | str) -> Column:
    """Return the index of the 64-bit word that contains the value's bit."""
    return shiftright(value, 6)


def bit_mask(value: Column | str) -> Column:
    """Return a word with only the value's bit set."""
    bit_position = pmod(value, lit(64)).cast("int")
    return call_function("shiftleft", lit(1).cast("long"), bit_position)
