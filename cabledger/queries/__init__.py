"""Predefined queries. Each takes a SparkSession and a snapshot folder, and returns a DataFrame.

Queries that write or stream run the real job on scratch copies of the snapshot's tables and read
back its output. Where a result can be expressed in plain SQL, `sql/<name>.sql` holds a DuckDB
reference query that the tests compare against.
"""

import inspect
import pkgutil
import re
from collections.abc import Callable
from importlib import import_module
from importlib.resources import files

from pyspark.sql import DataFrame, SparkSession

_SQL = files(__name__) / "sql"


def catalog() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return all queries by name, discovered from the public functions of this package's modules."""
    modules = (
        import_module(f"{__name__}.{info.name}")
        for info in pkgutil.iter_modules(__path__)
    )
    return {
        name: query
        for module in modules
        for name, query in inspect.getmembers(module, inspect.isfunction)
        if query.__module__ == module.__name__ and not name.startswith("_")
    }


def has_sql(name: str) -> bool:
    """Return whether `sql/<name>.sql` exists."""
    return (_SQL / f"{name}.sql").is_file()


def duckdb_sql(name: str) -> str:
    """Read `sql/<name>.sql`, recursively inlining each `$other` file reference as a subquery."""
    sql = (_SQL / f"{name}.sql").read_text(encoding="utf-8")
    return re.sub(r"\$([a-z_]+)", lambda match: f"({duckdb_sql(match[1])})", sql)
