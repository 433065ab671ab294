"""Look up the built-in queries by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from wakeline.queries import (
    fleet,
    intervals,
    learning,
    live,
    loading,
    pairs,
    reports,
    tracks,
)

QUERY_MODULES = (loading, reports, tracks, intervals, pairs, fleet, learning, live)


def get_all_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions of the query modules, keyed by name and in module order."""
    return {
        name: member
        for module in QUERY_MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and name[0] != "_"
    }
