"""Loading building blocks: conflict-skipping inserts, ids, defaults, versions.

These re-express the write patterns of a transactional loader as batch
DataFrame transformations:

* ``first_wins`` keeps, per key, the first row in a stated order. It is an
  aggregation of ``min(struct(order, row))``, so each task pre-reduces its
  rows before the shuffle and a hot key never gathers in one task.
* ``assign_surrogate_ids`` numbers rows densely in a stated order without a
  global single-task window: the rows are range-sorted and checkpointed,
  each partition's row count becomes an offset, and every row gets
  ``start + offset + position``.
* ``apply_defaults`` fills omitted or NULL columns with declared defaults.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from workledger.model import Table
from workledger.session import checkpointed


def first_wins(df: DataFrame, key: list[str], order: list[str]) -> DataFrame:
    """Per key, the row that comes first in ``order`` (ascending, NULLs first).

    The order columns must make rows of one key distinct.
    """
    rest = [c for c in df.columns if c not in key and c not in order]
    packed = F.struct(*[F.col(c) for c in order], *[F.col(c) for c in rest])
    best = df.groupBy(*key).agg(F.min(packed).alias("_first"))
    return best.select(*key, *[F.col(f"_first.{c}").alias(c) for c in order + rest]) \
               .select(*df.columns)


def assign_surrogate_ids(df: DataFrame, order: list[Column | str], id_col: str,
                         start: int | Column = 0) -> DataFrame:
    """Give rows ids ``start + 1, start + 2, ...`` in ``order``, without gaps.

    ``order`` must be a total order on the rows. The sorted rows are
    checkpointed to the session's checkpoint folder, which fixes their
    partitioning so that positions and partition offsets agree; the per
    partition counts are the only data that leaves the executors, one row
    per partition.
    """
    sorted_rows = checkpointed(df.orderBy(*order))
    positioned = sorted_rows.select(
        "*", F.spark_partition_id().alias("_part"),
        F.monotonically_increasing_id().alias("_mono"))
    counts = positioned.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0))
                            .alias("_offset"))
    # Offsets hold one row per partition of the sorted data.
    offsets = F.broadcast(offsets)
    start_col = start if isinstance(start, Column) else F.lit(start)
    # The low 33 bits of the monotonically increasing id are the row's
    # position inside its partition.
    position = F.col("_mono") - F.shiftleft(F.col("_part").cast("bigint"), 33)
    numbered = positioned.join(offsets, "_part").withColumn(
        id_col, (start_col + F.col("_offset") + position + 1).cast("bigint"))
    return numbered.drop("_part", "_mono", "_offset")


def apply_defaults(df: DataFrame, spec: Table) -> DataFrame:
    """Add omitted columns and replace NULLs with the declared defaults."""
    cols = []
    for c in spec.columns:
        if c.name in df.columns:
            value = F.col(c.name).cast(c.dtype)
            if c.default is not None:
                value = F.coalesce(value, F.lit(c.default).cast(c.dtype))
        else:
            value = F.lit(c.default).cast(c.dtype)
        cols.append(value.alias(c.name))
    return df.select(*cols)


def insert_values(spark, rows: list[dict], spec: Table) -> DataFrame:
    """Literal rows as a DataFrame of the table's schema, defaults filled."""
    present = [c.name for c in spec.columns if any(c.name in r for r in rows)]
    schema = ", ".join(f"`{c}` {spec.column(c).dtype.simpleString()}" for c in present)
    data = [tuple(r.get(c) for c in present) for r in rows]
    return apply_defaults(spark.createDataFrame(data, schema), spec)


def latest_version(history: DataFrame, entity: str, number: str, id_col: str,
                   payload: list[str]) -> DataFrame:
    """Per entity, the row with the largest version number (then largest id)."""
    best = F.max(F.struct(number, id_col, *payload))
    return history.groupBy(entity).agg(best.alias("_v")).select(
        entity, *[F.col(f"_v.{c}").alias(c) for c in [number, id_col, *payload]])


def without_clashes(stored: DataFrame, batch: DataFrame, keys: list[list[str]]) -> DataFrame:
    """The distinct rows of ``batch`` that repeat none of ``keys``, in ``stored`` or among themselves.

    Rows are taken in ascending order of their columns, and a skipped row blocks
    nothing. A key with a NULL never clashes. In each pass the rows that come
    first under all their keys are taken, and those that clash with them go; one
    key needs one pass, several keys seldom more than two.
    """
    row = F.struct(*batch.columns)
    left = batch.distinct()
    for key in keys:
        left = left.join(stored.select(*key), key, "left_anti")
    taken = None
    while True:
        judged = left.withColumn("_first", F.lit(True))
        for key in keys:
            best = left.dropna(subset=key).groupBy(*key).agg(F.min(row).alias("_best"))
            judged = judged.join(best, key, "left").withColumn(
                "_first", F.col("_first") & (F.col("_best").isNull() | (F.col("_best") == row))).drop("_best")
        judged = checkpointed(judged.select(*batch.columns, "_first"))
        won = judged.where("_first").drop("_first")
        taken = won if taken is None else taken.unionByName(won)
        left = judged.where("not _first").drop("_first")
        for key in keys:
            left = left.join(won.select(*key), key, "left_anti")
        if len(keys) == 1 or left.isEmpty():
            return taken
