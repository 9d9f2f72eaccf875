"""Query registry for looking up queries by name from the command line."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tastemill.queries import (
    clustering,
    comparisons,
    factors,
    graph,
    itemsets,
    loading,
    means,
    neighbors,
    profiling,
    similarity,
    streams,
    upkeep,
)

_MODULES = (
    loading,
    profiling,
    upkeep,
    means,
    itemsets,
    similarity,
    neighbors,
    factors,
    comparisons,
    clustering,
    graph,
    streams,
)


def all_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return every public function defined in the query modules, keyed by name."""
    return {
        name: member
        for module in _MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and name[0] != "_"
    }
