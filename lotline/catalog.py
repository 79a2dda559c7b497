"""Registry of named queries that run on a directory of input tables."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from lotline.analytics import queries as analytics
from lotline.learning import queries as learning
from lotline.plans import queries as plans
from lotline.quality import queries as quality

Query = Callable[[SparkSession, str], DataFrame]


def discover_queries() -> dict[str, Query]:
    """Return all public functions defined in the ``queries`` modules, keyed by name."""
    return {
        name: function
        for module in (plans, quality, analytics, learning)
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
