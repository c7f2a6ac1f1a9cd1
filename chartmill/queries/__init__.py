"""Built-in jobs that run against a data directory.

Each job is a function of ``(spark, data_dir)`` that reads ``<data_dir>/<table>.parquet`` and returns a DataFrame.
Jobs that write use a new warehouse in scratch space, so the data directory is never modified. Constants ending in
``_SQL`` hold equivalent DuckDB queries, used to verify the results independently.
"""

from __future__ import annotations

import inspect
import pkgutil
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession


def all_jobs() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return all jobs in this package, keyed by function name."""
    modules = (
        import_module(f"{__name__}.{module_info.name}")
        for module_info in pkgutil.iter_modules(__path__)
    )
    return {
        name: job
        for module in modules
        for name, job in inspect.getmembers(module, _is_job)
    }


def _is_job(member: object) -> bool:
    if not inspect.isfunction(member) or member.__name__.startswith("_"):
        return False
    parameters = inspect.signature(member).parameters.values()
    return [param.name for param in parameters if param.default is param.empty] == [
        "spark",
        "data_dir",
    ]
