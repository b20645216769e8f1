"""Handing teaching that nobody does yet to real staff, within the instance limit.

Work on an instance first goes to staff who already teach on it, which takes
up no further place. What is left of it is bundled, each bundle with at most one row of
each activity, and bundles go to staff with a free place in the instance's
periods. Bundles and staff are numbered per period and meet by number, so
a pass gives nearly everyone with a free place one bundle; passes end when no
bundle finds anyone. Nobody who could take a row is passed over.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from workledger.model import ALLOCATION
from workledger.operators.expand import expand_by_reference
from workledger.operators.loading import assign_surrogate_ids, first_wins
from workledger.operators.moves import judge_moves
from workledger.plans import reports
from workledger.plans.maintenance import PLACEHOLDER_EMPLOYEE, table_folder, write_table
from workledger.session import checkpointed, new_output_dir
from workledger.sources.tables import Tables

TASK = ["course_instance_id", "activity_id"]
PERIOD = ["study_year", "study_period"]


def _load(held: DataFrame, periods: DataFrame) -> DataFrame:
    """Distinct instances that each of the staff holds in each period, as ``n``."""
    return held.select("employee_id", "course_instance_id").distinct().join(periods, "course_instance_id").groupBy(
        "employee_id", *PERIOD).agg(F.count("*").alias("n"))


def _ranked(rows: DataFrame, order: str) -> DataFrame:
    return rows.withColumn("rank", F.row_number().over(Window.partitionBy(*TASK).orderBy(order)))


def to_holders(work: DataFrame, held: DataFrame, periods: DataFrame, limit: int) -> DataFrame:
    """``work`` rows with an ``employee_id`` who holds the instance, but not the activity, and is within the limit."""
    pairs = held.select("employee_id", "course_instance_id").distinct()
    holders = pairs.join(periods, "course_instance_id").join(_load(held, periods), ["employee_id", *PERIOD]).groupBy(
        "employee_id", "course_instance_id").agg(F.max("n").alias("most")).where(F.col("most") <= limit)
    able = holders.join(work.select(*TASK).distinct(), "course_instance_id").join(
        held, ["employee_id", *TASK], "left_anti")
    return checkpointed(_ranked(work, "allocation_id").join(_ranked(able, "employee_id"), [*TASK, "rank"]).select(
        "allocation_id", "employee_id", *TASK))


def _numbered(rows: DataFrame, order: list[str]) -> DataFrame:
    """``rows`` with their ``place`` within their ``span``, from 0, and the span's ``size``."""
    rows = assign_surrogate_ids(rows, ["span", *order], "number")
    spans = rows.groupBy("span").agg(F.min("number").alias("first"), F.count("*").alias("size"))
    return rows.join(F.broadcast(spans), "span").withColumn("place", F.col("number") - F.col("first")).drop("number", "first")


def free_staff(staff: DataFrame, spans: DataFrame, full: DataFrame) -> DataFrame:
    """``(employee_id, span)`` for all staff and ``spans``, without those in ``full``.

    Spark takes these rows for as few as the staff, so joins on them ask for a sort-merge
    join; otherwise all of them could be broadcast.
    """
    return expand_by_reference(staff.select("employee_id"), spans, "of").select("employee_id", "of.span").join(
        full.hint("merge"), ["employee_id", "span"], "left_anti")


def to_free_staff(bundles: DataFrame, staff: DataFrame, held: DataFrame, periods: DataFrame,
                  limit: int) -> DataFrame:
    """One pass: ``(course_instance_id, rank, employee_id)`` for bundles that found someone with a free place.

    A bundle looks at one more of the free staff than hold its instance, so it
    finds someone new if there is anyone. Where several want the same person in
    a period, the first one is served, and the others come again.
    """
    spans = bundles.select("span").distinct()
    full = _load(held, periods).where(F.col("n") >= limit).join(
        spans.select("span", F.explode("span").alias("p")).select("span", "p.*"), PERIOD).select("employee_id", "span")
    free = _numbered(free_staff(staff, spans, full), ["employee_id"])
    pairs = held.select("employee_id", "course_instance_id").distinct()
    known = pairs.groupBy("course_instance_id").agg(F.count("*").alias("holders"))
    asking = _numbered(bundles, ["course_instance_id", "rank"]).drop("size").join(
        F.broadcast(free.select("span", "size").distinct()), "span").join(known, "course_instance_id", "left")
    last = F.least(F.coalesce("holders", F.lit(0)), F.col("size") - 1)
    asked = asking.withColumn("step", F.explode(F.sequence(F.lit(0).cast("bigint"), last))).withColumn(
        "place", (F.col("place") + F.col("step")) % F.col("size"))
    found = asked.join(free.select("span", "place", "employee_id").hint("merge"), ["span", "place"]).join(
        pairs, ["employee_id", "course_instance_id"], "left_anti").groupBy("course_instance_id", "rank", "span").agg(
        F.min_by("employee_id", "step").alias("employee_id"))
    wish = F.struct("course_instance_id", "rank")
    found = checkpointed(found.withColumn("wish", wish).withColumn("p", F.explode("span")))
    served = found.groupBy("employee_id", "p").agg(F.min("wish").alias("served"))
    return checkpointed(found.join(served, ["employee_id", "p"]).groupBy("course_instance_id", "rank", "employee_id").agg(
        F.bool_and(F.col("wish") == F.col("served")).alias("ok")).where("ok").drop("ok"))


def assigned_work(t: Tables) -> DataFrame:
    """``(allocation_id, employee_id, salary_version_id)`` of the placeholder's rows; both NULL where a row stays.

    A row stays if its instance is unknown, or if everyone who could take it
    already has that activity of the instance or has no place left.
    """
    limit = reports.effective_limit(t)
    periods = checkpointed(reports.instance_periods(t).withColumnRenamed("instance_id", "course_instance_id"))
    staff = checkpointed(reports.current_salary(t).where(F.col("employee_id") != PLACEHOLDER_EMPLOYEE).join(
        t.raw("employee").select("employee_id"), "employee_id", "left_semi").select("employee_id", "salary_version_id"))
    rows = t.columns("allocation", "allocation_id", "employee_id", *TASK)
    unassigned = checkpointed(rows.where(F.col("employee_id") == PLACEHOLDER_EMPLOYEE).drop("employee_id"))
    held = checkpointed(rows.join(staff, "employee_id", "left_semi").select("employee_id", *TASK).distinct())
    work = unassigned.join(periods, "course_instance_id", "left_semi")

    given = to_holders(work, held, periods, limit)
    held = held.unionByName(given.drop("allocation_id"))
    spans = periods.groupBy("course_instance_id").agg(F.array_sort(F.collect_set(F.struct(*PERIOD))).alias("span"))
    work = checkpointed(_ranked(work.join(given, "allocation_id", "left_anti"), "allocation_id"))
    bundles = work.select("course_instance_id", "rank").distinct().join(spans, "course_instance_id")
    while True:
        taken = to_free_staff(bundles, staff, held, periods, limit)
        if taken.isEmpty():
            break
        new = checkpointed(work.join(taken, ["course_instance_id", "rank"]).select("allocation_id", "employee_id", *TASK))
        given, held = given.unionByName(new), held.unionByName(new.drop("allocation_id"))
        bundles = checkpointed(bundles.join(taken, ["course_instance_id", "rank"], "left_anti"))
    rest = work.drop("rank").join(given, "allocation_id", "left_anti")
    given = given.unionByName(to_holders(rest, held, periods, limit))
    return unassigned.join(given.select("allocation_id", "employee_id"), "allocation_id", "left").join(
        staff, "employee_id", "left").select("allocation_id", "employee_id", "salary_version_id")


def run_assign_unassigned_work(spark: SparkSession, root: str) -> DataFrame:
    """Hand the placeholder's allocations to staff and store the allocations with their new employees and rates."""
    t, out = Tables(spark, root), new_output_dir(spark, "assign_unassigned_work")
    outcome = write_table(assigned_work(t), f"{out}/outcome.parquet")
    store_new_staff(t, out, outcome.where("employee_id is not null"))
    return outcome


def handed_up(t: Tables) -> DataFrame:
    """Hand work beyond the instance limit to the supervisors of those who hold it.

    In each period an employee keeps the instances that came first, up to the
    limit; all rows of the others go to the supervisor at the supervisor's current
    rate, one after the other, as far as the limit leaves room there. A row stays where
    the supervisor is unknown, has no salary, or has that activity of the instance already.

    Returns ``(allocation_id, from_employee_id, employee_id, salary_version_id,
    accepted)`` for each row that a supervisor was asked to take.
    """
    limit, periods = reports.effective_limit(t), reports.instance_periods(t)
    rows = t.columns("allocation", "allocation_id", "employee_id", *TASK).where(F.col("employee_id") != PLACEHOLDER_EMPLOYEE)
    holding = rows.groupBy("employee_id", "course_instance_id").agg(F.min("allocation_id").alias("first")).join(
        periods.withColumnRenamed("instance_id", "course_instance_id"), "course_instance_id")
    place = F.row_number().over(Window.partitionBy("employee_id", *PERIOD).orderBy("first"))
    within = holding.withColumn("place", place).where(F.col("place") <= F.lit(limit)).select("employee_id", "course_instance_id", *PERIOD)
    beyond = holding.join(within, within.columns, "left_anti").select("employee_id", "course_instance_id").distinct()
    rates = reports.current_salary(t).select(F.col("employee_id").alias("supervisor_id"), "salary_version_id")
    supervisors = t.columns("employee", "employee_id", "supervisor_id").where(
        (F.col("supervisor_id") != F.col("employee_id")) & (F.col("supervisor_id") != PLACEHOLDER_EMPLOYEE)).join(rates, "supervisor_id")
    asked = rows.join(beyond, ["employee_id", "course_instance_id"], "left_semi").join(supervisors, "employee_id").select(
        "allocation_id", F.col("employee_id").alias("from_employee_id"), F.col("supervisor_id").alias("employee_id"), *TASK, "salary_version_id")
    asked = checkpointed(first_wins(asked, ["employee_id", *TASK], ["allocation_id"]).join(
        rows.select("employee_id", *TASK), ["employee_id", *TASK], "left_anti"))
    fits = judge_moves(t.allocation, asked, periods, limit).groupBy("allocation_id").agg(F.bool_and("accepted").alias("accepted"))
    return asked.join(fits, "allocation_id").select("allocation_id", "from_employee_id", "employee_id", "salary_version_id", "accepted")


def store_new_staff(t: Tables, out: str, given: DataFrame) -> None:
    """Write the allocations to ``out`` with the employees and salary versions of ``given``."""
    new = given.select("allocation_id", F.struct("employee_id", "salary_version_id").alias("new"))
    changed = {c: F.when(F.col("new").isNotNull(), F.col(f"new.{c}")).otherwise(F.col(c))
               for c in ("employee_id", "salary_version_id")}
    write_table(t.allocation.join(new, "allocation_id", "left").withColumns(changed).select(*ALLOCATION.column_names),
                table_folder(out, "allocation"), ALLOCATION)


def run_overload_relief(spark: SparkSession, root: str) -> DataFrame:
    """Hand work beyond the instance limit to supervisors and store the allocations with those that found room."""
    t, out = Tables(spark, root), new_output_dir(spark, "overload_relief")
    outcome = write_table(handed_up(t), f"{out}/outcome.parquet")
    store_new_staff(t, out, outcome.where("accepted"))
    return outcome
