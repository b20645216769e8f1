"""Set-based validators for the model's declared constraints.

Spark's Parquet tables enforce no keys, checks or references, so these jobs
find the rows that break them. Each walks the specs in
:mod:`workledger.model` and returns a small summary DataFrame; all tables
are judged on their distinct rows. Per table, every column is examined in
one aggregation pass, and the per-table results are unioned into a single
plan rather than collected one by one.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from workledger.model import TABLES, Table
from workledger.sources.tables import Tables, distinct_rows

VALIDATED_TABLES = (
    "allocation", "planned_activity", "course_instance", "course_layout",
    "course_layout_version", "person", "employee", "employee_salary_history",
    "department", "teaching_activity", "derived_activity_coeffs", "allocation_rule",
)


def _union(frames: list[DataFrame], spark: SparkSession, schema: StructType) -> DataFrame:
    if not frames:
        return spark.createDataFrame([], schema)
    return reduce(DataFrame.unionByName, frames)


def _count_per_column(t: Tables, table: str, conditions: dict[str, F.Column],
                      label: str, count_name: str) -> DataFrame:
    """Distinct rows of ``table`` per condition, as (table, label, count) rows.

    Only rows that meet some condition go through the removal of copies.
    """
    df = distinct_rows(t.raw(table).where(reduce(lambda a, b: a | b, conditions.values())), TABLES[table])
    aggs = [F.count(F.when(cond, F.lit(1))).alias(f"c{i}")
            for i, cond in enumerate(conditions.values())]
    counts = df.agg(*aggs)
    pairs = ", ".join(f"'{name}', c{i}" for i, name in enumerate(conditions))
    return counts.select(
        F.lit(table).alias("table_name"),
        F.expr(f"stack({len(conditions)}, {pairs}) AS ({label}, {count_name})"),
    ).where(F.col(count_name) > 0).select(
        "table_name", label, F.col(count_name).cast("bigint").alias(count_name))


def check_not_null(t: Tables, tables=VALIDATED_TABLES) -> DataFrame:
    """NULL counts of mandatory columns, one row per column with any NULL."""
    frames = []
    for name in tables:
        spec = TABLES[name]
        cols = dict.fromkeys([*spec.mandatory, *t.tightened.get(name, [])])
        conditions = {c: F.col(c).isNull() for c in cols}
        frames.append(_count_per_column(t, name, conditions,
                                        "column_name", "null_rows"))
    return _union(frames, t.spark, StructType([
        StructField("table_name", StringType()), StructField("column_name", StringType()),
        StructField("null_rows", LongType())]))


def _as_text(col: str) -> F.Column:
    return F.col(col).cast("string")


def check_primary_key(t: Tables, tables=VALIDATED_TABLES) -> DataFrame:
    """Primary key values that are NULL or held by two or more distinct rows."""
    frames = []
    for name in tables:
        spec = TABLES[name]
        if not spec.primary_key:
            continue
        key = spec.primary_key[0]
        counted = t.get(name).groupBy(key).agg(F.count(F.lit(1)).alias("rows"))
        frames.append(counted.where(F.col(key).isNull() | (F.col("rows") > 1)).select(
            F.lit(name).alias("table_name"), _as_text(key).alias("key_value"),
            F.col("rows").cast("bigint").alias("rows")))
    return _union(frames, t.spark, StructType([
        StructField("table_name", StringType()), StructField("key_value", StringType()),
        StructField("rows", LongType())]))


def check_unique(t: Tables, tables=VALIDATED_TABLES) -> DataFrame:
    """Values of unique keys held by two or more distinct rows; NULLs never clash."""
    frames = []
    for name in tables:
        spec = TABLES[name]
        for key in spec.unique:
            df = t.get(name).where(reduce(lambda a, b: a & b,
                                          [F.col(c).isNotNull() for c in key]))
            counted = df.groupBy(*key).agg(F.count(F.lit(1)).alias("rows"))
            frames.append(counted.where(F.col("rows") > 1).select(
                F.lit(name).alias("table_name"),
                F.lit(",".join(key)).alias("key_columns"),
                F.concat_ws("|", *[_as_text(c) for c in key]).alias("key_value"),
                F.col("rows").cast("bigint").alias("rows")))
    return _union(frames, t.spark, StructType([
        StructField("table_name", StringType()), StructField("key_columns", StringType()),
        StructField("key_value", StringType()), StructField("rows", LongType())]))


def check_predicate(t: Tables, tables=VALIDATED_TABLES) -> DataFrame:
    """Rows whose check condition is false (a NULL operand passes), per check."""
    frames = []
    for name in tables:
        spec = TABLES[name]
        if not spec.checks:
            continue
        conditions = {c.name: ~F.expr(c.sql) for c in spec.checks}
        frames.append(_count_per_column(t, name, conditions,
                                        "check_name", "failing_rows"))
    return _union(frames, t.spark, StructType([
        StructField("table_name", StringType()), StructField("check_name", StringType()),
        StructField("failing_rows", LongType())]))


def orphans(t: Tables, child: str, fk) -> DataFrame:
    """Distinct child rows whose non-NULL reference has no parent."""
    rows = t.raw(child).where(reduce(lambda a, b: a & b,
                                     [F.col(c).isNotNull() for c in fk.columns]))
    if fk.parent:
        # Only the existence of a parent key matters, so repeated parent rows
        # need not be removed first.
        parent = t.raw(fk.parent).select(
            *[F.col(p).alias(c) for p, c in zip(fk.parent_columns, fk.columns)])
        return distinct_rows(rows.join(parent, list(fk.columns), "left_anti"), TABLES[child])
    return distinct_rows(rows.where(~F.col(fk.columns[0]).isin(*fk.parent_values)), TABLES[child])


def check_foreign_key(t: Tables, tables=VALIDATED_TABLES) -> DataFrame:
    """Orphan counts per reference, one row per reference with any orphan."""
    frames = []
    for name in tables:
        for fk in TABLES[name].foreign_keys:
            frames.append(orphans(t, name, fk).agg(
                F.count(F.lit(1)).cast("bigint").alias("orphan_rows")).select(
                F.lit(name).alias("table_name"),
                F.lit(",".join(fk.columns)).alias("child_columns"),
                "orphan_rows"))
    result = _union(frames, t.spark, StructType([
        StructField("table_name", StringType()), StructField("child_columns", StringType()),
        StructField("orphan_rows", LongType())]))
    return result.where(F.col("orphan_rows") > 0).withColumnRenamed(
        "table_name", "child_table")


def check_type_bounds(t: Tables, tables=VALIDATED_TABLES) -> DataFrame:
    """Text values longer than their declared maximum, in Unicode code points."""
    frames = []
    for name in tables:
        spec: Table = TABLES[name]
        bounded = [c for c in spec.columns if c.max_length]
        if not bounded:
            continue
        conditions = {c.name: F.char_length(c.name) > F.lit(c.max_length) for c in bounded}
        frames.append(_count_per_column(t, name, conditions,
                                        "column_name", "over_long_rows"))
    return _union(frames, t.spark, StructType([
        StructField("table_name", StringType()), StructField("column_name", StringType()),
        StructField("over_long_rows", LongType())]))


def exact_duplicate_rows(t: Tables, tables=VALIDATED_TABLES) -> DataFrame:
    """Stored, distinct and repeated row counts per table (NULL equals NULL)."""
    frames = []
    for name in tables:
        raw = t.raw(name)
        per_row = raw.groupBy(*raw.columns).agg(F.count(F.lit(1)).alias("copies"))
        frames.append(per_row.agg(
            F.coalesce(F.sum("copies"), F.lit(0)).cast("bigint").alias("stored_rows"),
            F.count(F.lit(1)).cast("bigint").alias("distinct_rows")).select(
            F.lit(name).alias("table_name"), "stored_rows", "distinct_rows",
            (F.col("stored_rows") - F.col("distinct_rows")).alias("repeated_rows")))
    return _union(frames, t.spark, StructType([
        StructField("table_name", StringType()), StructField("stored_rows", LongType()),
        StructField("distinct_rows", LongType()), StructField("repeated_rows", LongType())]))


# Columns a loaded dataset may make mandatory once they are backfilled.
TIGHTENABLE = (("department", "manager_employee_id"), ("employee", "supervisor_id"))


def tighten_not_null(t: Tables, columns=TIGHTENABLE) -> DataFrame:
    """Whether each column can become mandatory: only when no NULL remains."""
    frames = [
        t.get(table).agg(F.count(F.when(F.col(column).isNull(), 1)).cast("bigint")
                         .alias("null_rows")).select(
            F.lit(table).alias("table_name"), F.lit(column).alias("column_name"),
            "null_rows", (F.col("null_rows") == 0).alias("accepted"))
        for table, column in columns
    ]
    return reduce(DataFrame.unionByName, frames)
