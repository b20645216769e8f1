"""Jobs over the stored tables: views, reports, audits and maintenance.

Beside the Spark jobs, ``sql/`` holds plain SQL statements of what several
of them return, written against the raw tables; the tests run them on an
independent engine and compare.
"""

from __future__ import annotations

from importlib import resources


def reference_sql(name: str) -> str:
    """The SQL statement stating what the job ``name`` returns."""
    return resources.files(__package__).joinpath("sql", f"{name}.sql").read_text()


def reference_sql_names() -> list[str]:
    folder = resources.files(__package__).joinpath("sql")
    return sorted(p.name[:-4] for p in folder.iterdir() if p.name.endswith(".sql"))
