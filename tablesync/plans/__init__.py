"""Feeds, merges, reports and sync pipelines built from the operators.

``sql/`` holds, for queries whose result is fully determined, the same result
written as plain SQL over tables registered under their names. The tests run
it on an embedded database and compare it with the Spark job.
"""

from __future__ import annotations

from importlib import resources


def reference_sql(name: str) -> str | None:
    """The SQL statement that states what job ``name`` returns, if there is one."""
    path = resources.files(__name__).joinpath("sql", f"{name}.sql")
    return path.read_text() if path.is_file() else None


def reference_sql_names() -> list[str]:
    """Names of the jobs that have reference SQL."""
    folder = resources.files(__name__).joinpath("sql")
    return sorted(p.name[:-4] for p in folder.iterdir() if p.name.endswith(".sql"))
