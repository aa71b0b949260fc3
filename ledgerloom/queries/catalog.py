"""Registry of query functions and their equivalent SQL, keyed by query name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.queries import (
    activity,
    addresses,
    donors,
    forecasts,
    graphs,
    integrity,
    loading,
    models,
    reports,
    sketches,
    streams,
)

Query = Callable[[SparkSession, str], DataFrame]

_MODULES = (
    reports,
    loading,
    integrity,
    activity,
    donors,
    addresses,
    graphs,
    sketches,
    models,
    forecasts,
    streams,
)

QUERIES: dict[str, Query] = {
    name: function
    for module in _MODULES
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and name[0] != "_"
}

EQUIVALENT_SQL: dict[str, str] = {
    name: sql
    for name, function in QUERIES.items()
    if (sql := getattr(inspect.getmodule(function), f"{name.upper()}_SQL", None))
}
