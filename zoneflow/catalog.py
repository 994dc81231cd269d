"""Registry of reports that run on a directory of raw tables, keyed by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable, Iterable
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

Report = Callable[[SparkSession, str], DataFrame]

_REPORT_MODULES = (
    "plans.queries",
    "sources.queries",
    "quality.queries",
    "incremental.queries",
    "matching.queries",
    "market.queries",
    "models.queries",
    "plans.steps",
    "sources.steps",
    "models.steps",
)


def _is_report(func: Callable) -> bool:
    is_public = not func.__name__.startswith("_")
    return is_public and list(inspect.signature(func).parameters) == [
        "spark",
        "tables_dir",
    ]


def discover_reports(modules: Iterable[str]) -> dict[str, Report]:
    """Find all public functions with the signature ``(spark, tables_dir)`` defined in the given modules."""
    return {
        name: func
        for module in modules
        for name, func in inspect.getmembers(import_module(module), inspect.isfunction)
        if func.__module__ == module and _is_report(func)
    }


def reports() -> dict[str, Report]:
    """Return all built-in reports, keyed by name."""
    return discover_reports(f"zoneflow.{module}" for module in _REPORT_MODULES)
