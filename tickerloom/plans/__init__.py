"""Predefined queries: functions that take `(spark, data_dir)` and return a DataFrame.

`data_dir` contains the tables defined in `sources.catalog`. Queries that write files use a new
directory under `spark.checkpoint.dir`; call the functions in `jobs` to set the output paths.

Each module has a companion `<module>_sql` with independent reference implementations in DuckDB
SQL. The tests compare the results of the two.
"""

from __future__ import annotations

import importlib
import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

AREAS = (
    "universe",
    "prices",
    "features",
    "training",
    "evaluation",
    "backtests",
    "portfolios",
)


def all_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions of all query modules, keyed by name."""
    modules = [importlib.import_module(f"{__name__}.{area}") for area in AREAS]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
