"""Every job and report as a function of ``(spark, tables)``, where ``tables`` is a directory of input tables.

Input tables are read-only. A query that writes data creates a fresh lake with its own catalog database in the shared
checkpoint directory, runs the job there and returns its output.

If a query can be expressed in plain SQL, ``sql/<query>.sql`` holds a DuckDB reference implementation that the tests
compare it against. ``sql/partial`` covers the deterministic part of results that can otherwise vary, such as estimates.
"""

import importlib
import inspect
import pkgutil
from collections.abc import Callable
from importlib import resources
from string import Template

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

_SQL_DIR = resources.files(__name__) / "sql"


def all_queries() -> dict[str, Query]:
    """Return all query functions in this package, keyed by name."""
    modules = (
        importlib.import_module(f"{__name__}.{module.name}")
        for module in pkgutil.iter_modules(__path__)
    )
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "tables"]
    }


def list_sql_queries() -> list[str]:
    """Return the names of the queries that have a reference SQL statement."""
    return sorted(
        file.name.removesuffix(".sql") for file in _SQL_DIR.iterdir() if file.is_file()
    )


def load_sql(name: str) -> str:
    """Load a query's SQL with shared fragments expanded. The SQL expects views named after the input tables."""
    return expand_sql_fragments((_SQL_DIR / f"{name}.sql").read_text(encoding="utf-8"))


def expand_sql_fragments(sql: str) -> str:
    """Replace each ``${name}`` with the fragment ``sql/shared/name.sql``."""
    template = Template(sql)
    fragments = {
        name: load_sql(f"shared/{name}").strip() for name in template.get_identifiers()
    }
    return template.safe_substitute(fragments)
