"""DataFrame operators over a Marketplace bundle, grouped by area of the business.

``sql/`` holds, for queries whose answer SQL can state exactly, a DuckDB
statement over the raw tables that computes the same rows; the test suite
compares each operator with it.
"""

from __future__ import annotations

from importlib.resources import files


def reference_sql(name: str) -> str:
    """The SQL statement that states what query ``name`` returns."""
    return (files("marketlens.operators") / "sql" / f"{name}.sql").read_text()


def reference_sql_names() -> list[str]:
    folder = files("marketlens.operators") / "sql"
    return sorted(p.name[:-4] for p in folder.iterdir() if p.name.endswith(".sql"))
