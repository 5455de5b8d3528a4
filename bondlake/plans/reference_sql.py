"""Reference SQL that states, in plain SQL over the input tables, what a job returns.

Each `sql/<job>.sql` file is written for DuckDB with the input tables
registered as views under their own names. The test suite runs it next to the
Spark job and compares the two results row for row.
"""

from __future__ import annotations

from importlib import resources


def reference_sql(name: str) -> str:
    """Text of `sql/<name>.sql`."""
    return resources.files("bondlake.plans").joinpath("sql", f"{name}.sql").read_text(encoding="utf-8")


def reference_sql_names() -> list[str]:
    """Names of every job that has reference SQL."""
    folder = resources.files("bondlake.plans").joinpath("sql")
    return sorted(p.name[:-4] for p in folder.iterdir() if p.name.endswith(".sql"))
