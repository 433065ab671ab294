"""Null-check predicates."""

from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql.functions import isnull


def any_null(*col_names: str) -> Column:
    """Check if any of the named columns is null."""
    return reduce(or_, map(isnull, col_names))
