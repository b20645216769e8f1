"""Keeping the course catalogue: deliveries from the registry and the plan of the next study year."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from workledger.functions.decimals import exact_sum, round2
from workledger.model import ALLOCATION, COURSE_INSTANCE, PLANNED_ACTIVITY, TABLES
from workledger.operators.loading import assign_surrogate_ids, first_wins, without_clashes
from workledger.plans import reports, views
from workledger.plans.maintenance import PLACEHOLDER_EMPLOYEE, table_folder, write_table
from workledger.session import new_output_dir
from workledger.sources.tables import Tables, read_typed

#: What may not repeat in each table of the catalogue; the first key names a row.
CATALOGUE_KEYS = {
    "course_layout": [["course_code"]],
    "course_layout_version": [["layout_version_id"], ["course_code", "version_no"]],
    "course_instance": [["instance_id"]],
}


def delivery_before(t: Tables, year: int) -> dict[str, DataFrame]:
    """The instances of the years before ``year``, their courses and the layout versions that they pin."""
    instances = t.course_instance.where(F.col("study_year") < F.lit(year))
    pinned = instances.select("course_code", F.col("layout_version_no").alias("version_no"))
    return {
        "course_layout": t.course_layout.join(instances, "course_code", "left_semi"),
        "course_layout_version": t.course_layout_version.join(pinned, ["course_code", "version_no"], "left_semi"),
        "course_instance": instances,
    }


def load_delivery(spark: SparkSession, stored: str | None, delivery: dict[str, DataFrame],
                  out: str) -> dict[str, DataFrame]:
    """Add to the tables in ``stored`` (None: empty ones) what does not clash, and write them to ``out``.

    Returns the added rows of each table. Stored rows never change, and a
    delivery that is loaded again adds nothing.
    """
    added = {}
    for name, rows in delivery.items():
        spec = TABLES[name]
        rows = rows.select(*spec.column_names)
        before = rows.where(F.lit(False)) if stored is None else read_typed(spark, stored, name)
        added[name] = write_table(without_clashes(before, rows, CATALOGUE_KEYS[name]), f"{out}/added/{name}.parquet")
        write_table(before.unionByName(added[name]), table_folder(out, name), spec)
    return added


def run_catalogue_delivery_load(spark: SparkSession, root: str) -> DataFrame:
    """Load the catalogue up to 2023, then deliver all of it: the keys of the rows that this adds."""
    t, out = Tables(spark, root), new_output_dir(spark, "catalogue_delivery_load")
    load_delivery(spark, None, delivery_before(t, 2024), f"{out}/first")
    added = load_delivery(spark, f"{out}/first", {name: t.get(name) for name in CATALOGUE_KEYS}, f"{out}/second")
    keys = [rows.select(F.lit(name).alias("table_name"), F.col(CATALOGUE_KEYS[name][0][0]).cast("string").alias("row_key"))
            for name, rows in added.items()]
    return keys[0].unionByName(keys[1]).unionByName(keys[2])


def repeated_instances(t: Tables, year: int) -> DataFrame:
    """The instances of ``year`` once more for the year after, with ``source_instance_id``.

    Each takes its course's newest layout version; courses without one are left
    out. New ids go on from the largest number that the new year already has.
    """
    source = first_wins(t.course_instance.where(F.col("study_year") == F.lit(year)), ["instance_id"],
                        ["course_code", "layout_version_no", "study_period", "num_students"])
    newest = t.course_layout_version.groupBy("course_code").agg(F.max("version_no").alias("layout_version_no"))
    repeated = source.drop("layout_version_no").withColumnRenamed("instance_id", "source_instance_id").join(
        newest, "course_code").withColumn("study_year", F.lit(year + 1))
    taken = t.raw("course_instance").where(F.col("instance_id").rlike(rf"^{year + 1}-[0-9]{{1,18}}\z"))
    last = taken.agg(F.max(F.substring("instance_id", 6, 18).cast("bigint"))).first()[0] or 0
    return assign_surrogate_ids(repeated, ["source_instance_id"], "number", last).withColumn(
        "instance_id", F.concat(F.lit(f"{year + 1}-"), F.col("number").cast("string"))).select(
        "source_instance_id", *COURSE_INSTANCE.column_names)


def repeated_plans(t: Tables, instances: DataFrame) -> DataFrame:
    """Copies of the source instances' plans for ``instances``, under new ids; derived activities are not planned."""
    derived = t.teaching_activity.where("is_derived").select("activity_id")
    ids = instances.select(F.col("source_instance_id").alias("course_instance_id"), "instance_id")
    plans = t.planned_activity.join(derived, "activity_id", "left_anti").join(ids, "course_instance_id")
    last = t.raw("planned_activity").agg(F.max("planned_activity_id")).first()[0] or 0
    order = ["instance_id", "activity_id", "planned_hours", "planned_activity_id"]
    numbered = assign_surrogate_ids(plans.select(*order), order, "new_id", last)
    return numbered.select(F.col("new_id").alias("planned_activity_id"),
                           F.col("instance_id").alias("course_instance_id"), "activity_id", "planned_hours")


def plan_year_after(t: Tables, year: int, out: str) -> tuple[DataFrame, DataFrame]:
    """Write the tables with the instances and plans of ``year`` repeated in the year after.

    Returns the new instances, with ``source_instance_id``, and their activities' hours.
    """
    instances = write_table(repeated_instances(t, year), f"{out}/new/course_instance.parquet")
    plans = write_table(repeated_plans(t, instances), f"{out}/new/planned_activity.parquet")
    write_table(t.course_instance.unionByName(instances.drop("source_instance_id")),
                table_folder(out, "course_instance"), COURSE_INSTANCE)
    write_table(t.planned_activity.unionByName(plans), table_folder(out, "planned_activity"), PLANNED_ACTIVITY)
    new = t.replace(course_instance=instances.drop("source_instance_id"), planned_activity=plans)
    return instances, views.activity_hours(new).withColumnRenamed("course_instance_id", "instance_id")


def run_next_year_plan(spark: SparkSession, root: str) -> DataFrame:
    """Repeat the instances and plans of 2026 in 2027, and tell the teaching hours that each will need."""
    instances, needs = plan_year_after(Tables(spark, root), 2026, new_output_dir(spark, "next_year_plan"))
    hours = needs.groupBy("instance_id").agg(exact_sum("effective_hours").alias("hours"))
    return instances.join(hours, "instance_id", "left").select(
        "source_instance_id", *COURSE_INSTANCE.column_names,
        F.coalesce("hours", F.lit(0)).cast("decimal(38,2)").alias("total_effective_hours"))


def staffed(t: Tables, instances: DataFrame, needs: DataFrame, limit: int) -> DataFrame:
    """Who teaches the new ``instances``, for how many hours and at what cost.

    The hours of an activity are shared among those who taught it in the source
    instance, by their hours there; the placeholder takes what nobody taught. In each
    period people keep their first ``limit`` instances and leave the others' shares to the
    placeholder. Hours and costs are rounded to cents, halves away from zero.
    """
    work = needs.groupBy("instance_id", "activity_id").agg(exact_sum("effective_hours").alias("need")).where("need > 0").join(
        instances.select("instance_id", "source_instance_id", "study_period"), "instance_id")
    salaries = reports.current_salary(t).select("employee_id", "salary_version_id", "salary_hour")
    taught = t.allocation.where("allocated_hours > 0").join(salaries, "employee_id", "left_semi").join(
        instances.select(F.col("source_instance_id").alias("course_instance_id")), "course_instance_id", "left_semi").groupBy(
        F.col("course_instance_id").alias("source_instance_id"), "activity_id", "employee_id").agg(exact_sum("allocated_hours").alias("own"))
    totals = taught.groupBy("source_instance_id", "activity_id").agg(exact_sum("own").alias("all"))
    job = ["source_instance_id", "activity_id"]
    # In whole cents and by integer division, so that nothing is rounded twice.
    cents = {name: (F.coalesce(name, F.lit(1)) * 100).cast("decimal(18,0)") for name in ("need", "own", "all")}
    shares = work.join(totals, job, "left").join(taught, job, "left").withColumns(cents).select(
        *job, "instance_id", "study_period", F.coalesce("employee_id", F.lit(PLACEHOLDER_EMPLOYEE)).cast("bigint").alias("employee_id"),
        (F.expr("(2 * need * own + all) div (2 * all)").cast("decimal(20,0)") / 100).cast("decimal(38,2)").alias("hours"))
    by_id = Window.partitionBy("employee_id", "study_period").orderBy("source_instance_id")
    kept = shares.where(F.col("employee_id") != PLACEHOLDER_EMPLOYEE).select("employee_id", "study_period", "source_instance_id").distinct() \
        .withColumn("place", F.row_number().over(by_id)).where(F.col("place") <= F.lit(limit)).select("employee_id", "source_instance_id", "place")
    given = shares.join(kept, ["employee_id", "source_instance_id"], "left").withColumn(
        "employee_id", F.when(F.col("place").isNull(), PLACEHOLDER_EMPLOYEE).otherwise(F.col("employee_id")).cast("bigint"))
    return given.groupBy(*job, "instance_id", "employee_id").agg(exact_sum("hours").alias("allocated_hours")).join(
        salaries, "employee_id", "left").select(
        *job, "employee_id", "salary_version_id", "allocated_hours", "instance_id",
        round2(F.col("allocated_hours").cast("decimal(20,2)") * F.col("salary_hour"), 32).cast("decimal(38,2)").alias("cost"))


def run_next_year_staffing(spark: SparkSession, root: str) -> DataFrame:
    """Staff the instances of 2027 with those who teach in 2026, and append their allocations."""
    t, out = Tables(spark, root), new_output_dir(spark, "next_year_staffing")
    staff = write_table(staffed(t, *plan_year_after(t, 2026, out), reports.effective_limit(t)), f"{out}/new/staffing.parquet")
    last = t.raw("allocation").agg(F.max("allocation_id")).first()[0] or 0
    new = assign_surrogate_ids(staff, ["source_instance_id", "activity_id", "employee_id"], "allocation_id", last).withColumnRenamed(
        "instance_id", "course_instance_id").withColumn("entered_at", F.current_timestamp())
    write_table(t.allocation.unionByName(new.select(*[F.col(c.name).cast(c.dtype) for c in ALLOCATION.columns])),
                table_folder(out, "allocation"), ALLOCATION)
    return staff.select("source_instance_id", "activity_id", "employee_id", "salary_version_id", "allocated_hours", "cost")
