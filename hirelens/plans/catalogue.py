"""Registry of named queries for the CLI and other tools."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from hirelens.plans import (
    cleaning,
    combinations,
    dashboards,
    ingest,
    market,
    pay,
    predictions,
    skills,
    tracking,
    trends,
)

_MODULES = (
    ingest,
    cleaning,
    dashboards,
    market,
    pay,
    skills,
    combinations,
    trends,
    tracking,
    predictions,
)


def named_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions of the query modules, keyed by name and ordered by topic."""
    return {
        name: function
        for module in _MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }
