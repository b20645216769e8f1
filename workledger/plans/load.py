"""Loading raw tables into validated ones, empty or filled.

Tables load in dependency order, parents first, each judged against the
parents already loaded:

1. mandatory columns, check conditions and text lengths;
2. references to loaded parents (a NULL reference passes), and no plans for
   derived activities;
3. primary and unique keys, where stored rows win every clash and then the row
   with the smallest primary key (then smallest row); a skipped row blocks nothing;
4. the per-period instance limit over allocations in ``allocation_id`` order.

References that form a cycle are set in a second phase. Employees load
without supervisors, and each supervisor is then set only where that employee
was loaded. Departments load without managers, employees against them, and each
manager is then set only where it works in that department. Finally the manager
column is made mandatory if no department is left without one; from then on
departments without a manager are rejected. Plan rows that
arrive without an id are numbered after the largest stored one.

Rejected rows wait, with their reasons, and are judged again with the next
delivery, which may bring the rows that they refer to. Every loaded table is
written and read back before its children use it, which cuts the plan lineage
between phases.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from workledger.model import LOAD_ORDER, TABLES, Table
from workledger.operators import rules
from workledger.operators.loading import apply_defaults, without_clashes
from workledger.plans import reports
from workledger.plans.maintenance import plan_id_assignment, table_folder, write_table
from workledger.session import checkpointed, new_output_dir, sized
from workledger.sources.tables import Tables, read_typed, scan_typed, tighten

REASON = "reason"


def _any_null(columns: Iterable[str]) -> F.Column:
    return reduce(lambda a, b: a | b, [F.col(c).isNull() for c in columns])


def _kept(df: DataFrame) -> DataFrame:
    """``df`` written once as a table, which takes less room than a checkpoint."""
    return write_table(df, new_output_dir(df.sparkSession, "judged"))


def _row_checks(spec: Table) -> F.Column:
    """The first reason a row breaks a column-level rule, else NULL."""
    failures = [(F.col(c.name).isNull(), f"{c.name} is NULL") for c in spec.columns if not c.nullable]
    failures += [(~F.expr(check.sql), f"check {check.name} fails") for check in spec.checks]
    failures += [(F.char_length(c.name) > F.lit(c.max_length), f"{c.name} longer than {c.max_length}")
                 for c in spec.columns if c.max_length]
    return F.coalesce(*[F.when(failed, text) for failed, text in failures])


def _with_sharing(spec: Table, judged: DataFrame, rows: DataFrame, stored: DataFrame) -> DataFrame:
    """``judged`` with ``_shares``: whether a row has no primary key, or the value of some key in common with another row.

    The keys of the ``stored`` rows that share one are added, marked as ``_held``. Rows that are already dealt out by a
    part of a unique key, as after a join with missing parents, are not shuffled again to compare that key.
    """
    primary = list(spec.primary_key)
    repeated = sized(rows.select(*primary).unionByName(stored.select(*primary)).dropna().groupBy(*primary).count().where(
        "count > 1").select(*primary))
    keys = stored.select(*dict.fromkeys([*primary, *(c for key in spec.unique for c in key)]), F.lit(True).alias("_held"))
    every = judged.withColumn("_held", F.lit(False)).unionByName(keys, allowMissingColumns=True)
    shares = F.col("_repeated").isNotNull() | _any_null(primary)
    for i, key in enumerate(spec.unique):
        # A key with a NULL never clashes; such rows are spread by their primary key.
        apart = F.when(_any_null(key), F.xxhash64(*primary))
        every = every.withColumn(f"_same{i}", F.count("*").over(Window.partitionBy(*key, apart)))
        shares |= ~_any_null(key) & (F.col(f"_same{i}") > 1)
    return every.join(repeated.withColumn("_repeated", F.lit(True)), primary, "left").select(
        *judged.columns, "_held", shares.alias("_shares")).where("_shares or not _held")


def validate(spec: Table, rows: DataFrame, parents: dict[str, DataFrame], stored: DataFrame,
             deferred: str | None = None) -> tuple[DataFrame, DataFrame]:
    """Split rows into those that may join ``stored`` and those that may not, with a reason.

    Rows may come repeatedly; those that are stored already are in neither part.
    References to tables outside ``parents`` are not judged. The column ``deferred``
    is judged and returned as NULL, with its values in ``_given``.

    Missing parents are found by their keys alone. Rows that share a key are few in
    most deliveries, and only they are compared whole.
    """
    given = {c: c for c in spec.column_names}
    if deferred:
        given[deferred] = "_given"
        rows = rows.withColumn("_given", F.col(deferred)).withColumn(deferred, F.lit(None).cast(spec.column(deferred).dtype))
    columns, judged = rows.columns, rows.withColumn(REASON, _row_checks(spec))
    for fk in spec.foreign_keys:
        of, text = list(fk.columns), f"{','.join(fk.columns)} has no parent"
        if fk.parent == "":
            orphan = F.col(of[0]).isNotNull() & ~F.col(of[0]).isin(*fk.parent_values)
            judged = judged.withColumn(REASON, F.coalesce(REASON, F.when(orphan, text)))
        elif fk.parent in parents:
            keys = parents[fk.parent].select(*[F.col(p).alias(c) for p, c in zip(fk.parent_columns, of)])
            orphans = sized(rows.select(*of).dropna().distinct().join(keys, of, "left_anti"))
            judged = judged.join(orphans.withColumn("_orphan", F.lit(True)), of, "left").withColumn(
                REASON, F.coalesce(REASON, F.when(F.col("_orphan"), text))).drop("_orphan")
    if spec.name == "planned_activity":
        derived = parents["teaching_activity"].where("is_derived").select("activity_id", F.lit(True).alias("_derived"))
        judged = judged.join(derived, "activity_id", "left").withColumn(
            REASON, F.coalesce(REASON, F.when(F.col("_derived"), "activity is derived"))).drop("_derived")
    if not spec.primary_key:
        judged = checkpointed(judged.select(*columns, REASON).distinct().join(stored, columns, "left_anti").select(*columns, REASON))
        return judged.where(F.col(REASON).isNull()).drop(REASON), judged.where(F.col(REASON).isNotNull())

    primary = list(spec.primary_key)
    judged = _kept(_with_sharing(spec, judged.select(*columns, REASON), rows, stored))
    rivals = sized(stored.join(sized(judged.where("_held").select(*primary)), primary, "left_semi"))
    judged = judged.where("not _held").drop("_held")
    alone = judged.where("not _shares").drop("_shares")
    known = reduce(lambda a, b: a & b, [F.col(f"r.{given[c]}").eqNullSafe(F.col(f"s.{c}")) for c in spec.column_names])
    contested = sized(judged.where("_shares").drop("_shares").distinct().alias("r").join(rivals.alias("s"), known, "left_anti"))
    sound = contested.where(F.col(REASON).isNull()).drop(REASON)
    taken = sized(without_clashes(rivals, sound, [primary, *map(list, spec.unique)]))
    clashes = sound.exceptAll(taken).withColumn(REASON, F.lit("a key is already loaded"))
    broken = F.col(REASON).isNotNull()
    return (alone.where(~broken).drop(REASON).unionByName(taken),
            alone.where(broken).unionByName(contested.where(broken)).unionByName(clashes))


def _set_where_loaded(rows: DataFrame, column: str, loaded: DataFrame) -> DataFrame:
    """``rows`` with ``column`` set as given where ``loaded`` has the row that it refers to."""
    return rows.join(loaded.distinct().withColumn("_loaded", F.lit(True)), loaded.columns, "left").withColumn(
        column, F.when(F.col("_loaded"), F.col("_given"))).drop("_loaded")


def load_delivery(spark: SparkSession, delivery: Tables, out: str, before: str | None = None) -> DataFrame:
    """Load the raw tables of ``delivery`` and what waits in the folder ``before`` on top of the tables stored there.

    All tables are written to ``out``, the rejected rows to ``waiting`` in it. Stored
    rows never change. Returns per table how many rows were stored, added and rejected.
    """
    earlier = Tables(spark, before) if before else delivery
    loaded: dict[str, DataFrame] = {}
    counts = {}

    def stored(name: str) -> DataFrame:
        return read_typed(spark, before, name) if before else spark.createDataFrame([], TABLES[name].schema).where("false")

    def arriving(name: str) -> DataFrame:
        spec, rows = TABLES[name], delivery.raw(name)
        if name == "planned_activity":
            numbered = F.col("planned_activity_id").isNotNull()
            plans = delivery.replace(planned_activity=rows.where(numbered).unionByName(rows.where(~numbered).distinct()))
            rows = plan_id_assignment(plans, stored(name).agg(F.max("planned_activity_id")).first()[0] or 0)
        rows = apply_defaults(rows, spec)
        return rows.unionByName(spark.read.schema(spec.schema).parquet(f"{before}/waiting/{name}.parquet")) if before else rows

    def store(name: str, added: DataFrame, rejected: DataFrame) -> None:
        columns = TABLES[name].column_names
        waiting = write_table(rejected.select(*columns, REASON), f"{out}/waiting/{name}.parquet")
        loaded[name] = write_table(stored(name).unionByName(added.select(*columns)), table_folder(out, name), TABLES[name],
                                   earlier.tightened.get(name, ()))
        held = stored(name).count()
        counts[name] = (name, held, loaded[name].count() - held, waiting.count())

    for name in LOAD_ORDER:
        spec = TABLES[name]
        if name == "department":
            # Written once its managers are known.
            departments, unfit = validate(spec, arriving(name), loaded, stored(name), "manager_employee_id")
            loaded[name] = stored(name).unionByName(departments.drop("_given"))
            continue
        if name == "employee":
            added, rejected = validate(spec, arriving(name), loaded, stored(name), "supervisor_id")
            colleagues = stored(name).select("employee_id").unionByName(added.select("employee_id"))
            store(name, _set_where_loaded(added, "supervisor_id", colleagues.select(F.col("employee_id").alias("_given"))),
                  rejected.withColumn("supervisor_id", F.col("_given")))
            managed = _set_where_loaded(departments, "manager_employee_id", loaded[name].select(
                F.col("employee_id").alias("_given"), "department_id"))
            if "manager_employee_id" in earlier.tightened.get("department", ()):
                without = F.col("manager_employee_id").isNull()
                unfit = unfit.unionByName(managed.where(without).withColumn(REASON, F.lit("manager_employee_id is NULL")))
                managed = managed.where(~without)
            store("department", managed, unfit.withColumn("manager_employee_id", F.col("_given")))
            continue
        added, rejected = validate(spec, arriving(name), loaded, stored(name))
        if name == "allocation":
            t = delivery.replace(course_instance=loaded["course_instance"], allocation_rule=loaded["allocation_rule"])
            limit = reports.effective_limit(t)
            judged = rules.judge_instance_limit(stored(name), added, reports.instance_periods(t), limit)
            over = rules.first_rejection(judged, limit).select("allocation_id", REASON)
            added = _kept(added.join(over, "allocation_id", "left").select(*spec.column_names, REASON))
            rejected = rejected.unionByName(added.where(F.col(REASON).isNotNull()))
            added = added.where(F.col(REASON).isNull()).drop(REASON)
        store(name, added, rejected)

    mandatory = [(table, column) for table, columns in earlier.tightened.items() for column in columns]
    if mandatory:
        tighten(spark, out, mandatory)
    elif loaded["department"].where("manager_employee_id is null").isEmpty():
        tighten(spark, out, [("department", "manager_employee_id")])
    return spark.createDataFrame([counts[name] for name in LOAD_ORDER],
                                 "table_name string, stored_rows bigint, added_rows bigint, waiting_rows bigint")


def load_dataset(spark: SparkSession, root: str, out: str) -> DataFrame:
    """Load, validate and store every raw table of ``root``; return a per-table summary."""
    raw = Tables(spark, root, {name: scan_typed(spark, root, name) for name in LOAD_ORDER})
    summary = [(r.table_name, raw.raw(r.table_name).count(), r.added_rows, r.waiting_rows)
               for r in load_delivery(spark, raw, out).collect()]
    departments = read_typed(spark, out, "department")
    total, unmanaged = departments.count(), departments.where("manager_employee_id is null").count()
    summary.append(("department managers", total, total - unmanaged, unmanaged))
    return spark.createDataFrame(
        summary, "table_name string, stored_rows bigint, loaded_rows bigint, rejected_rows bigint")


def run_load_dataset(spark: SparkSession, root: str) -> DataFrame:
    """Load every raw table into a new folder; see :func:`load_dataset`."""
    return load_dataset(spark, root, new_output_dir(spark, "load_dataset"))
