"""Registry of all named queries."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from kithstars.plans import (
    friend_graph,
    graph_algorithms,
    merges,
    models,
    ratings,
    social,
    steps,
    streams,
    text_jobs,
)

QueryFunction = Callable[[SparkSession, str], DataFrame]

MODULES = (
    text_jobs,
    steps,
    friend_graph,
    graph_algorithms,
    ratings,
    social,
    models,
    merges,
    streams,
)

QUERIES: dict[str, QueryFunction] = {
    name: member
    for module in MODULES
    for name, member in vars(module).items()
    if inspect.isfunction(member)
    and member.__module__ == module.__name__
    and name[0] != "_"
}


def get_query_sql(name: str) -> str | None:
    """Return the reference SQL for a query, or None if it has none."""
    return getattr(inspect.getmodule(QUERIES[name]), f"{name.upper()}_SQL", None)
