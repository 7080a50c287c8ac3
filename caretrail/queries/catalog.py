"""Registry of the predefined queries, keyed by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from caretrail.queries import (
    jobs,
    journeys,
    live,
    mart,
    models,
    quality,
    synthetic,
    utilization,
)

QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: function
    for module in (mart, quality, journeys, utilization, jobs, live, models, synthetic)
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
}
