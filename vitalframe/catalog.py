"""Registry of named queries for the CLI, and the reference SQL used to cross-check them.

A query is a function of ``(spark, data_dir)`` with optional keyword parameters. Most have an
independent reference implementation in DuckDB SQL, in the ``sql`` directory of their package.
"""

from __future__ import annotations

import importlib
import pkgutil
import re
from collections.abc import Callable
from functools import cache
from pathlib import Path

from pyspark.sql import DataFrame

Query = Callable[..., DataFrame]

_PACKAGE_DIR = Path(__file__).parent
_QUERY_PACKAGES = (
    "analytics jobs models monitoring plans stages streaming views".split()
)
_INCLUDE_PATTERN = re.compile(r"@(\w+)")
_query_registry: dict[str, Query] = {}


def query(function: Query) -> Query:
    """Register a function in the query catalog under its own name."""
    _query_registry[function.__name__] = function
    return function


def all_queries() -> dict[str, Query]:
    """Import the query modules and return all queries on the health tables, keyed by name."""
    for package in _QUERY_PACKAGES:
        for module in pkgutil.iter_modules([str(_PACKAGE_DIR / package)]):
            importlib.import_module(f"{__package__}.{package}.{module.name}")
    return dict(sorted(_query_registry.items()))


@cache
def _find_sql_files() -> dict[str, Path]:
    return {path.stem: path for path in _PACKAGE_DIR.glob("*/sql/*.sql")}


def has_reference_sql(name: str) -> bool:
    return name in _find_sql_files()


def load_reference_sql(name: str) -> str:
    """Load ``<name>.sql``, recursively inlining each ``@other`` include as a subquery."""
    sql = _find_sql_files()[name].read_text(encoding="utf-8")
    return _INCLUDE_PATTERN.sub(
        lambda match: f"(\n{load_reference_sql(match[1])})", sql
    )
