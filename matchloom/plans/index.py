"""Discover the built-in queries and their reference SQL by name."""

from __future__ import annotations

import inspect
import re
from collections.abc import Callable
from importlib import import_module
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

AREAS = (
    "backfill",
    "fetching",
    "pairing",
    "matches",
    "profiles",
    "events",
    "catalog",
    "status",
    "messages",
    "insights",
    "learning",
)

_PLANS_DIR = Path(__file__).parent


def discover_queries() -> dict[str, Query]:
    """Return the public functions defined in each area's `queries` module, keyed by name."""
    modules = [import_module(f"{__package__}.{area}.queries") for area in AREAS]
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }


def load_sql_statements() -> dict[str, str]:
    """Load each query's reference SQL, if any, as a self-contained DuckDB statement over the input tables."""
    return {
        path.stem: _load_sql_with_views(path)
        for area in AREAS
        for path in sorted((_PLANS_DIR / area).glob("*.sql"))
    }


def _load_sql_with_views(path: Path) -> str:
    """Load a SQL statement, recursively inlining the shared `views/` named in `-- uses:` lines as CTEs."""
    views: dict[str, str] = {}

    def load_with_dependencies(sql_path: Path) -> str:
        sql = sql_path.read_text(encoding="utf-8")
        for line in re.findall(r"^-- uses: (.+)$", sql, re.MULTILINE):
            for name in line.split(", "):
                if name not in views:
                    views[name] = load_with_dependencies(
                        _PLANS_DIR / "views" / f"{name}.sql"
                    )
        return sql

    statement = load_with_dependencies(path)
    if not views:
        return statement
    ctes = ",\n".join(f"{name} AS (\n{sql})" for name, sql in views.items())
    return f"WITH {ctes}\nSELECT * FROM (\n{statement})"
