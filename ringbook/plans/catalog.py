"""Discovery of named queries and loading of their reference SQL definitions."""

import inspect
import re
from collections.abc import Callable
from importlib import resources

from pyspark.sql import DataFrame

from ringbook.plans import (
    callbacks,
    days,
    dispatch,
    ledger,
    planning,
    predictions,
    steps,
    streams,
    tables,
    trial,
)

QUERY_MODULES = (
    planning,
    days,
    dispatch,
    callbacks,
    streams,
    tables,
    ledger,
    trial,
    predictions,
    steps,
)

_SQL_FOLDER = resources.files(__package__) / "sql"
_USES_PATTERN = re.compile(r"^-- uses: (.*)$", re.MULTILINE)


def get_named_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return every public function defined in the query modules, keyed by name."""
    return {
        name: function
        for module in QUERY_MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }


def has_sql_definition(name: str) -> bool:
    """Return whether a query has a SQL definition. Estimates and fitted models cannot be expressed in SQL."""
    return (_SQL_FOLDER / f"{name}.sql").is_file()


def load_sql_definition(name: str) -> str:
    """Return a query's SQL as one DuckDB statement over the input tables, written for clarity rather than speed.

    Each file lists its dependencies in a ``-- uses:`` line, and they become common table expressions in that
    order. A ``table=file`` entry shadows an input table with that file's result in all subsequent CTEs.
    """
    ctes: dict[str, str] = {}

    def add_cte(entry: str) -> None:
        table, _, cte_name = entry.rpartition("=")
        if cte_name not in ctes:
            sql = (_SQL_FOLDER / f"{cte_name}.sql").read_text(encoding="utf-8")
            for dependency in " ".join(_USES_PATTERN.findall(sql)).split():
                add_cte(dependency)
            ctes[cte_name] = sql
        if table:
            ctes[table] = f"FROM {cte_name}"

    add_cte(name)
    cte_definitions = ",\n".join(
        f"{cte_name} AS (\n{sql})" for cte_name, sql in ctes.items()
    )
    return f"WITH {cte_definitions}\nSELECT * FROM {name}"
