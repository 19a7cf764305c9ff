"""Registry of all queries by name. Each takes a SparkSession and a staging directory, and returns a DataFrame."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from casklake.analytics import queries as analytics
from casklake.maintenance import queries as maintenance
from casklake.models import queries as models
from casklake.plans import queries as plans
from casklake.profiling import queries as profiling
from casklake.quality import queries as quality
from casklake.streaming import queries as streaming

QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: function
    for module in (plans, quality, profiling, maintenance, streaming, analytics, models)
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
}
