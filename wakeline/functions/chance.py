"""Statistical significance of event counts."""

import math

from pyspark.sql import Column
from pyspark.sql.functions import log, try_divide, when


def poisson_surprisal(observed: Column, expected: Column) -> Column:
    """Return the negative log Poisson probability of a count, or 0 unless it exceeds ``expected``.

    Assumes independent events and uses Stirling's approximation.
    """
    log_likelihood_ratio = (
        observed * log(try_divide(observed, expected)) - observed + expected
    )
    return when(
        observed > expected, log_likelihood_ratio + log(math.tau * observed) / 2
    ).otherwise(0.0)
