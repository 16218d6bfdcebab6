"""Discovery of named queries."""

from __future__ import annotations

import inspect
from collections.abc import Callable, Iterable
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

from crossline.plans import (
    ingest,
    jobs,
    models,
    quality,
    reports,
    signals,
    strategy,
    streams,
)

Query = Callable[[SparkSession, str], DataFrame]

_QUERY_MODULES = (ingest, signals, reports, strategy, quality, jobs, streams, models)


def discover_queries(
    modules: Iterable[ModuleType] = _QUERY_MODULES,
) -> dict[str, Query]:
    """Return the public functions defined in the query modules, keyed by name."""
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }
