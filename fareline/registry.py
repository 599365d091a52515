"""Registry of built-in queries by name. Each takes a session and a data directory and returns a DataFrame."""

import inspect
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

from fareline.fleet import queries as fleet
from fareline.models import queries as models
from fareline.operators import queries as operators
from fareline.plans import queries as plans
from fareline.quality import queries as quality
from fareline.reports import queries as reports
from fareline.sources import queries as sources

Query = Callable[[SparkSession, str], DataFrame]


def get_all_queries() -> dict[str, Query]:
    return discover_queries(sources, operators, plans, quality, reports, fleet, models)


def discover_queries(*modules: ModuleType) -> dict[str, Query]:
    """Return the public functions defined in ``modules``, keyed by name."""
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
