"""Guarded writes: business rules and validated intake of new rows.

Stored and arriving allocations are told apart by ``entered_at``: rows
entered before the cutoff are the stored table, later rows the batch being
loaded, judged in ``allocation_id`` order.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from workledger.model import ALLOCATION, PLANNED_ACTIVITY
from workledger.operators import rules
from workledger.operators.loading import assign_surrogate_ids
from workledger.operators.moves import judge_moves
from workledger.operators.parsing import typed_rows
from workledger.plans import reports
from workledger.plans.maintenance import (
    PLACEHOLDER_EMPLOYEE,
    entered_before,
    table_folder,
    write_table,
)
from workledger.plans.views import not_derived
from workledger.session import checkpointed, new_output_dir
from workledger.sources.tables import Tables

# Allocations entered before this instant form the stored table.
INTAKE_CUTOFF = "2021-01-01T00:00:00Z"

TRIPLE = ["employee_id", "course_instance_id", "activity_id"]


def split_by_entry(t: Tables, cutoff: str = INTAKE_CUTOFF) -> tuple[DataFrame, DataFrame]:
    alloc = t.allocation
    return alloc.where(entered_before(cutoff)), alloc.where(~entered_before(cutoff))


def rule_allocation_limit_insert(t: Tables, stored: DataFrame | None = None,
                                 batch: DataFrame | None = None) -> DataFrame:
    """Batch allocations rejected by the per-period instance limit."""
    if stored is None or batch is None:
        stored, batch = split_by_entry(t)
    limit = reports.effective_limit(t)
    judged = rules.judge_instance_limit(stored, batch, reports.instance_periods(t), limit)
    return rules.first_rejection(judged, limit)


def reassignment(t: Tables, from_employee: int = PLACEHOLDER_EMPLOYEE, year: int = 2026,
                 period: str = "P4", department_id: int = 1) -> DataFrame:
    """An update handing one employee's allocations of one period to a manager.

    The unassigned placeholder's allocations on instances of ``year`` and
    ``period`` move to the manager of ``department_id``; the rows keep
    their id, instance and activity.
    """
    manager = t.department.where(F.col("department_id") == F.lit(department_id)) \
                          .select(F.min("manager_employee_id")).first()[0]
    instances = t.course_instance.where(
        (F.col("study_year") == F.lit(year)) & (F.col("study_period") == F.lit(period))
    ).select(F.col("instance_id").alias("course_instance_id"))
    moved = t.allocation.where(F.col("employee_id") == F.lit(from_employee)) \
                        .join(instances, "course_instance_id", "left_semi")
    if manager is None:
        return moved.where(F.lit(False))
    return moved.withColumn("employee_id", F.lit(manager).cast("bigint"))


def rule_allocation_limit_update(t: Tables, updates: DataFrame | None = None) -> DataFrame:
    """Updated allocations rejected by the instance limit.

    Updates are judged in ``allocation_id`` order. One that is rejected stays
    with its employee and instance, and takes a place there for later ones.
    """
    limit = reports.effective_limit(t)
    updates = reassignment(t) if updates is None else updates
    return rules.first_rejection(judge_moves(t.allocation, updates, reports.instance_periods(t), limit), limit)


def _flag(df: DataFrame, keys: DataFrame, on: list[str] | tuple, flag: str) -> DataFrame:
    """Mark rows of ``df`` whose key occurs in ``keys``."""
    return df.join(keys.select(*on).distinct().withColumn(flag, F.lit(True)), list(on), "left")


def allocation_intake(t: Tables, stored: DataFrame | None = None,
                      batch: DataFrame | None = None) -> DataFrame:
    """Judge every batch allocation: validity first, then the instance limit.

    Returns every batch row, all its columns, with ``accepted`` and a
    ``reason`` for rejections. Invalid rows never take a place under the limit; among
    rows with the same (employee, instance, activity), the first one the
    limit accepts wins.
    """
    if stored is None or batch is None:
        stored, batch = split_by_entry(t)
    # Existence checks need only key columns; repeated rows do not matter.
    emp = t.raw("employee").select("employee_id")
    inst = t.raw("course_instance").select(F.col("instance_id").alias("course_instance_id"))
    act = t.raw("teaching_activity").select("activity_id")
    ver = t.raw("employee_salary_history").select("salary_version_id")
    rows = _flag(batch, emp, ["employee_id"], "_emp")
    rows = _flag(rows, inst, ["course_instance_id"], "_inst")
    rows = _flag(rows, act, ["activity_id"], "_act")
    rows = _flag(rows, ver, ["salary_version_id"], "_ver")
    rows = _flag(rows, stored, TRIPLE, "_dup")
    invalid = (F.when(F.col("salary_version_id").isNull(), "salary version missing")
               .when(F.col("allocated_hours") < 0, "negative hours")
               .when(F.col("_emp").isNull(), "unknown employee")
               .when(F.col("_inst").isNull(), "unknown course instance")
               .when(F.col("_act").isNull(), "unknown activity")
               .when(F.col("_ver").isNull(), "unknown salary version")
               .when(F.col("_dup"), "employee, instance and activity already stored"))
    # The judged batch feeds the limit ranking, the verdict join and the
    # output; checkpointing it computes the five checks once and cuts the
    # lineage in the shared checkpoint folder.
    rows = rows.withColumn("_invalid", invalid) \
               .drop("_emp", "_inst", "_act", "_ver", "_dup")
    rows = checkpointed(rows)
    valid = rows.where(F.col("_invalid").isNull())
    limit = reports.effective_limit(t)
    judged = rules.judge_instance_limit(stored, valid, reports.instance_periods(t), limit)
    verdict = judged.groupBy("allocation_id").agg(
        F.bool_and("accepted").alias("_within_limit"))
    within = valid.join(verdict, "allocation_id")
    firsts = (within.where("_within_limit").groupBy(*TRIPLE)
              .agg(F.min("allocation_id").alias("allocation_id"))
              .select("allocation_id").withColumn("_first", F.lit(True)))
    within = within.join(firsts, "allocation_id", "left")
    over = F.format_string("employee %d would hold more than %d instances in that period",
                           F.col("employee_id"), F.lit(limit))
    reason = (F.when(~F.col("_within_limit"), over)
              .when(F.col("_first").isNull(),
                    "employee, instance and activity already accepted in this batch"))
    columns = ALLOCATION.column_names
    judged_valid = within.select(*columns, reason.alias("reason"))
    judged_invalid = rows.where(F.col("_invalid").isNotNull()).select(
        *columns, F.col("_invalid").alias("reason"))
    return judged_valid.unionByName(judged_invalid).select(
        *columns, F.col("reason").isNull().alias("accepted"), "reason")


def planned_activity_intake(t: Tables) -> DataFrame:
    """Judge plan rows that arrived without ids and number the accepted ones.

    Rows are judged in (course_instance_id, activity_id, planned_hours)
    order; accepted rows get ids after the largest stored id.
    """
    plans = t.planned_activity
    stored = plans.where(F.col("planned_activity_id").isNotNull())
    batch = plans.where(F.col("planned_activity_id").isNull()).drop("planned_activity_id")
    acts = t.teaching_activity.select("activity_id", not_derived().alias("_plannable"))
    inst = t.raw("course_instance").select(F.col("instance_id").alias("course_instance_id"))
    rows = batch.join(acts, "activity_id", "left")
    rows = _flag(rows, inst, ["course_instance_id"], "_inst")
    rows = _flag(rows, stored, ["course_instance_id", "activity_id"], "_dup")
    invalid = (F.when(F.col("_plannable").isNull(), "unknown activity")
               .when(~F.col("_plannable"), "derived activity")
               .when(F.col("_inst").isNull(), "unknown course instance")
               .when(F.col("planned_hours") < 0, "negative hours")
               .when(F.col("_dup"), "instance and activity already stored"))
    rows = rows.withColumn("reason", invalid)
    order = ["course_instance_id", "activity_id", "planned_hours"]
    valid = rows.where(F.col("reason").isNull())
    firsts = (valid.groupBy("course_instance_id", "activity_id")
              .agg(F.min("planned_hours").alias("planned_hours"))
              .withColumn("_first", F.lit(True)))
    rows = rows.join(firsts, order, "left").withColumn(
        "reason", F.coalesce("reason", F.when(F.col("_first").isNull(),
                                              F.lit("instance and activity already accepted"))))
    start = stored.agg(F.coalesce(F.max("planned_activity_id"), F.lit(0))).first()[0]
    accepted = rows.where(F.col("reason").isNull()).select(*order)
    numbered = assign_surrogate_ids(accepted, order, "planned_activity_id", start)
    rejected = rows.where(F.col("reason").isNotNull()).select(
        *order, F.lit(None).cast("bigint").alias("planned_activity_id"), "reason")
    return numbered.withColumn("reason", F.lit(None).cast("string")) \
                   .unionByName(rejected) \
                   .withColumn("accepted", F.col("reason").isNull())


# ---------------------------------------------------------------------------
# Jobs over a folder of stored tables
# ---------------------------------------------------------------------------

def run_rule_allocation_limit_insert(spark: SparkSession, root: str) -> DataFrame:
    return rule_allocation_limit_insert(Tables(spark, root))


def run_rule_allocation_limit_update(spark: SparkSession, root: str) -> DataFrame:
    return rule_allocation_limit_update(Tables(spark, root))


def run_rule_no_derived_planned(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return rules.rule_no_derived_planned(t.planned_activity, t.teaching_activity)


def run_rule_manager_in_department(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return rules.rule_manager_in_department(t.department, t.employee)


class RejectedRows(ValueError):
    """A strict load found rows that break the rules; nothing was appended."""


def append_allocations(t: Tables, stored: DataFrame, batch: DataFrame, out: str,
                       strict: bool = False) -> DataFrame:
    """Judge a batch, then append the accepted rows to the stored ones under ``out``.

    The judged rows are written once, in folders by verdict; the accepted
    folder is appended to the stored rows as the new allocation table and
    the rejected folder is the quarantine, each read back with partition
    pruning rather than judged again. In ``strict`` mode a single rejected
    row fails the whole batch before anything is appended, and the error
    names a few of them.
    """
    spark = t.spark
    judged_path = f"{out}/judged.parquet"
    verdicts = allocation_intake(t, stored, batch)
    verdicts.write.partitionBy("accepted").parquet(judged_path)
    judged = spark.read.schema(verdicts.schema).parquet(judged_path)
    if strict:
        rejected = judged.where(~F.col("accepted"))
        count = rejected.count()
        if count:
            sample = rejected.select("allocation_id", "reason").limit(5).collect()
            listed = "; ".join(f"{r.allocation_id}: {r.reason}" for r in sample)
            raise RejectedRows(f"{count} allocations rejected, e.g. {listed}")
    accepted = judged.where(F.col("accepted")).select(*ALLOCATION.column_names)
    write_table(stored.unionByName(accepted), table_folder(out, "allocation"))
    return judged.select("allocation_id", "accepted", "reason")


def load_text_allocations(rows: DataFrame, out: str) -> DataFrame:
    """Write allocations delivered as text: good rows as a typed table, the others as text with a reason for each bad field.

    Returns the id of each row, its bad fields in column order and its hours as loaded.
    """
    judged = write_table(typed_rows(rows, ALLOCATION), f"{out}/judged.parquet")
    good = F.size("reasons") == 0
    write_table(judged.where(good).select("typed.*"), table_folder(out, "allocation"), ALLOCATION)
    write_table(judged.where(~good).drop("typed"), f"{out}/quarantine.parquet")
    return judged.select(
        "typed.allocation_id", F.when(~good, F.array_join("reasons.column_name", ",")).alias("bad_fields"),
        F.when(good, F.col("typed.allocated_hours")).alias("allocated_hours"))


def run_allocation_intake(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    stored, batch = split_by_entry(t)
    return append_allocations(t, stored, batch, new_output_dir(spark, "allocation_intake"))


def run_planned_activity_intake(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    out = new_output_dir(spark, "planned_activity_intake")
    verdict_path = f"{out}/verdict.parquet"
    planned_activity_intake(t).write.parquet(verdict_path)
    verdict = spark.read.parquet(verdict_path)
    verdict.where(~F.col("accepted")).write.parquet(f"{out}/quarantine.parquet")
    stored = t.planned_activity.where(F.col("planned_activity_id").isNotNull())
    new = verdict.where("accepted").select(*PLANNED_ACTIVITY.column_names)
    write_table(reduce(DataFrame.unionByName, [stored, new]),
                table_folder(out, "planned_activity"))
    return verdict.select("course_instance_id", "activity_id", "planned_hours",
                          "accepted", "planned_activity_id")
