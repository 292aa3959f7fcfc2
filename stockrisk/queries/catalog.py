"""Discover the predefined queries and index them by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from stockrisk.queries import (
    dashboards,
    deliveries,
    inventory,
    layers,
    models,
    publishing,
    quality,
    risk,
    sales,
    scenarios,
    steps,
    streams,
)

Query = Callable[[SparkSession, str], DataFrame]

_TOPIC_MODULES = (
    layers,
    quality,
    sales,
    models,
    risk,
    scenarios,
    inventory,
    deliveries,
    publishing,
    dashboards,
    streams,
    steps,
)


def all_queries() -> dict[str, Query]:
    """Return the public functions of the topic modules by name, roughly in pipeline order."""
    return {
        name: member
        for module in _TOPIC_MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }


def describe_query(query: Query) -> str:
    """Return the first line of the query's docstring."""
    return inspect.getdoc(query).splitlines()[0]
