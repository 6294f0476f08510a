"""Registry of queries and jobs by name, used by the CLI and tests."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable
from dataclasses import dataclass
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

from feedlens import jobs, queries


@dataclass(frozen=True)
class Query:
    """A query over a directory of tables, with the equivalent DuckDB SQL if it can be expressed in SQL."""

    run: Callable[[SparkSession, str], DataFrame]
    sql: str | None


def _discover_entry_points(package: ModuleType) -> dict[str, Callable]:
    """Find the public functions in a package's modules whose first parameter is ``spark``."""
    entry_points = {}
    for module_info in pkgutil.iter_modules(package.__path__, f"{package.__name__}."):
        for name, function in inspect.getmembers(
            importlib.import_module(module_info.name), inspect.isfunction
        ):
            is_public = function.__module__ == module_info.name and not name.startswith(
                "_"
            )
            if (
                is_public
                and next(iter(inspect.signature(function).parameters), None) == "spark"
            ):
                entry_points[name] = function
    return dict(sorted(entry_points.items()))


def all_queries() -> dict[str, Query]:
    """Return all queries in ``feedlens.queries``, keyed by name."""
    return {
        name: Query(
            function, getattr(inspect.getmodule(function), f"{name.upper()}_SQL", None)
        )
        for name, function in _discover_entry_points(queries).items()
    }


def all_jobs() -> dict[str, Callable]:
    """Return all jobs in ``feedlens.jobs``, keyed by name."""
    return _discover_entry_points(jobs)
