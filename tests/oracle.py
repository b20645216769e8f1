"""Comparing a Spark result with SQL run by DuckDB over the same files."""

from __future__ import annotations

import datetime as dt
import decimal
import os
from collections import Counter

import duckdb

TABLE_NAMES = (
    "allocation", "planned_activity", "course_instance", "course_layout",
    "course_layout_version", "person", "employee", "employee_salary_history",
    "department", "teaching_activity", "derived_activity_coeffs", "allocation_rule",
    "salary_version_start",
)


def duckdb_rows(sql: str, root: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLE_NAMES:
        path = os.path.join(root, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, decimal.Decimal):
        return v.normalize() if v == v.to_integral_value() else v.normalize()
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, float):
        return decimal.Decimal(repr(v)).normalize()
    return v


def normalized(rows) -> Counter:
    return Counter(tuple(_norm(v) for v in r) for r in rows)


def assert_same_rows(spark_df, sql: str, root: str, ordered: bool = False):
    cols, expected = duckdb_rows(sql, root)
    assert spark_df.columns == cols, (spark_df.columns, cols)
    got = [tuple(r) for r in spark_df.collect()]
    if ordered:
        assert [tuple(_norm(v) for v in r) for r in got] == \
               [tuple(_norm(v) for v in r) for r in expected]
    a, b = normalized(got), normalized(expected)
    missing, extra = b - a, a - b
    assert not missing and not extra, (
        f"{len(got)} rows vs {len(expected)}; missing {list(missing.items())[:5]}, "
        f"extra {list(extra.items())[:5]}")
