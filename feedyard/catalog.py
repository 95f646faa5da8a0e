"""Discover the built-in queries and their equivalent SQL."""

import inspect
from collections.abc import Callable
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from feedyard.plans.board import queries as board
from feedyard.plans.contacts import queries as contacts
from feedyard.plans.duty import queries as duty
from feedyard.plans.fleet import queries as fleet
from feedyard.plans.hr import queries as hr
from feedyard.plans.telematics import queries as telematics
from feedyard.plans.timeoff import queries as timeoff
from feedyard.plans.warehouse import queries as warehouse
from feedyard.streaming import queries as streaming

Query = Callable[[SparkSession, str], DataFrame]


def get_builtin_queries() -> dict[str, Query]:
    """Return all built-in queries, keyed by name."""
    return {
        name: function
        for module in (
            hr,
            timeoff,
            contacts,
            telematics,
            duty,
            fleet,
            board,
            warehouse,
            streaming,
        )
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }


def get_equivalent_sql(query: Query) -> str | None:
    """Return DuckDB SQL that produces the same rows from the raw feeds, or None if the query's result is not exact."""
    sql_path = Path(inspect.getfile(query)).with_name(f"{query.__name__}.sql")
    return sql_path.read_text(encoding="utf-8") if sql_path.exists() else None
