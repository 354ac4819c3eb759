"""Reference implementations of the entry points in plain DuckDB SQL.

Each statement is stored next to its entry point, in `sql/NAME.sql`. The statements favour clarity
over speed and share no logic with the Spark code, so tests can cross-check the two. They may
reference the tables and the shared views in `plans/sql_views`.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from importlib.resources import files


def _load_views() -> dict[str, str]:
    view_paths = files("tillwise.plans").joinpath("sql_views").iterdir()
    return {
        path.name.removesuffix(".sql"): path.read_text("utf-8") for path in view_paths
    }


def _resolve_view_dependencies(statement: str, views: dict[str, str]) -> dict[str, str]:
    """Return the views that a statement transitively depends on, in topological order."""
    dependencies: dict[str, str] = {}
    for name in re.findall(r"(?:FROM|JOIN)\s+(\w+)", statement):
        if name in views:
            dependencies |= _resolve_view_dependencies(views[name], views) | {
                name: views[name]
            }
    return dependencies


def build_sql_spec(entry_point: Callable) -> str | None:
    """Return self-contained reference SQL for an entry point, or None if it has no SQL spec."""
    package = entry_point.__module__.rpartition(".")[0]
    sql_file = package and files(package).joinpath("sql", f"{entry_point.__name__}.sql")
    if not sql_file or not sql_file.is_file():
        return None
    statement = sql_file.read_text("utf-8")
    ctes = [
        f"{name} AS (\n{body})"
        for name, body in _resolve_view_dependencies(statement, _load_views()).items()
    ]
    if not ctes:
        return statement
    return "WITH " + ",\n".join(ctes) + f"\nSELECT * FROM (\n{statement})"
