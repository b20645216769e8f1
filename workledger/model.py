"""The data model: every table's declared schema, keys, checks and references.

The specs are plain data so that the validators in
:mod:`workledger.operators.constraints` stay generic: they walk these lists
and build one Spark job per concern.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

BIGINT = LongType()
INT = IntegerType()
TEXT = StringType()
BOOL = BooleanType()
TS = TimestampType()


def DEC(p: int, s: int) -> DecimalType:
    return DecimalType(p, s)


@dataclass(frozen=True)
class Column:
    name: str
    dtype: DataType
    nullable: bool = False          # declared NOT NULL unless True
    max_length: int | None = None   # VARCHAR(n) limit in characters
    default: object = None          # value for an omitted column


@dataclass(frozen=True)
class Check:
    name: str
    sql: str                        # Spark SQL condition; NULL passes


@dataclass(frozen=True)
class ForeignKey:
    columns: tuple[str, ...]
    parent: str                     # table name, or "" for a literal code list
    parent_columns: tuple[str, ...]
    on_delete: str = "restrict"     # restrict | cascade | set null
    parent_values: tuple[str, ...] = ()


@dataclass(frozen=True)
class Table:
    name: str
    columns: tuple[Column, ...]
    primary_key: tuple[str, ...] = ()
    unique: tuple[tuple[str, ...], ...] = ()
    checks: tuple[Check, ...] = ()
    foreign_keys: tuple[ForeignKey, ...] = ()
    # Columns whose equal values mark exact copies in the raw feed, so a
    # projection that keeps them may remove copies after projecting.
    copy_key: tuple[str, ...] = ()
    # True when the raw feed never stores a row twice.
    rows_unique: bool = False
    # Columns the stored table is laid out by (partition folders).
    partition_by: tuple[str, ...] = ()

    @property
    def schema(self) -> StructType:
        return StructType([StructField(c.name, c.dtype, True) for c in self.columns])

    @property
    def column_names(self) -> list[str]:
        return [c.name for c in self.columns]

    def column(self, name: str) -> Column:
        for c in self.columns:
            if c.name == name:
                return c
        raise KeyError(f"{self.name} has no column {name}")

    @property
    def mandatory(self) -> list[str]:
        return [c.name for c in self.columns if not c.nullable]

    def with_mandatory(self, name: str) -> "Table":
        """The same spec with one more column declared NOT NULL."""
        cols = tuple(replace(c, nullable=False) if c.name == name else c
                     for c in self.columns)
        return replace(self, columns=cols)


# Study period codes accepted by the period reference.
PERIOD_CODES = ("P1", "P2", "P3", "P4")

TABLES: dict[str, Table] = {}


def _add(t: Table) -> Table:
    TABLES[t.name] = t
    return t


PERSON = _add(Table(
    "person",
    (
        Column("personal_number", TEXT, max_length=32),
        Column("first_name", TEXT),
        Column("last_name", TEXT),
        Column("email", TEXT),
        Column("phone_number", TEXT),
        Column("address", TEXT),
    ),
    primary_key=("personal_number",),
    unique=(("email",),),
    copy_key=("personal_number",),
))

DEPARTMENT = _add(Table(
    "department",
    (
        Column("department_id", BIGINT),
        Column("department_name", TEXT),
        Column("manager_employee_id", BIGINT, nullable=True),
    ),
    primary_key=("department_id",),
    unique=(("department_name",), ("manager_employee_id",)),
    foreign_keys=(
        ForeignKey(("manager_employee_id",), "employee", ("employee_id",), "set null"),
    ),
    rows_unique=True,
))

EMPLOYEE = _add(Table(
    "employee",
    (
        Column("employee_id", BIGINT),
        Column("personal_number", TEXT, max_length=32),
        Column("department_id", BIGINT),
        Column("job_title", TEXT, max_length=80),
        Column("skill_set", TEXT),
        Column("supervisor_id", BIGINT, nullable=True),
    ),
    primary_key=("employee_id",),
    unique=(("personal_number",),),
    foreign_keys=(
        ForeignKey(("personal_number",), "person", ("personal_number",)),
        ForeignKey(("department_id",), "department", ("department_id",)),
        ForeignKey(("supervisor_id",), "employee", ("employee_id",), "set null"),
    ),
    copy_key=("employee_id",),
))

COURSE_LAYOUT = _add(Table(
    "course_layout",
    (
        Column("course_code", TEXT, max_length=16),
        Column("course_name", TEXT),
    ),
    primary_key=("course_code",),
    rows_unique=True,
))

COURSE_LAYOUT_VERSION = _add(Table(
    "course_layout_version",
    (
        Column("layout_version_id", BIGINT),
        Column("course_code", TEXT, max_length=16),
        Column("version_no", INT),
        Column("hp", DEC(4, 1)),
        Column("min_students", INT),
        Column("max_students", INT),
    ),
    primary_key=("layout_version_id",),
    unique=(("course_code", "version_no"),),
    checks=(
        Check("hp_positive", "hp > 0"),
        Check("min_students_nonneg", "min_students >= 0"),
        Check("max_not_below_min", "max_students >= min_students"),
    ),
    foreign_keys=(
        ForeignKey(("course_code",), "course_layout", ("course_code",)),
    ),
    rows_unique=True,
))

COURSE_INSTANCE = _add(Table(
    "course_instance",
    (
        Column("instance_id", TEXT, max_length=32),
        Column("course_code", TEXT, max_length=16),
        Column("layout_version_no", INT),
        Column("study_year", INT),
        Column("study_period", TEXT, max_length=2),
        Column("num_students", INT),
    ),
    primary_key=("instance_id",),
    checks=(
        Check("year_in_range", "study_year BETWEEN 2000 AND 2100"),
        Check("students_nonneg", "num_students >= 0"),
    ),
    foreign_keys=(
        ForeignKey(("course_code",), "course_layout", ("course_code",)),
        ForeignKey(("course_code", "layout_version_no"), "course_layout_version",
                   ("course_code", "version_no")),
        ForeignKey(("study_period",), "", ("code",), parent_values=PERIOD_CODES),
    ),
    partition_by=("study_year",),
))

TEACHING_ACTIVITY = _add(Table(
    "teaching_activity",
    (
        Column("activity_id", BIGINT),
        Column("activity_name", TEXT),
        Column("factor", DEC(6, 2)),
        Column("is_derived", BOOL, nullable=True, default=False),
    ),
    primary_key=("activity_id",),
    unique=(("activity_name",),),
    checks=(Check("factor_positive", "factor > 0"),),
    rows_unique=True,
))

DERIVED_ACTIVITY_COEFFS = _add(Table(
    "derived_activity_coeffs",
    (
        Column("activity_id", BIGINT),
        Column("const", DEC(12, 4)),
        Column("hp_coeff", DEC(12, 4)),
        Column("students_coeff", DEC(12, 4)),
    ),
    primary_key=("activity_id",),
    foreign_keys=(
        ForeignKey(("activity_id",), "teaching_activity", ("activity_id",), "cascade"),
    ),
    rows_unique=True,
))

PLANNED_ACTIVITY = _add(Table(
    "planned_activity",
    (
        Column("planned_activity_id", BIGINT),
        Column("course_instance_id", TEXT, max_length=32),
        Column("activity_id", BIGINT),
        Column("planned_hours", DEC(10, 2)),
    ),
    primary_key=("planned_activity_id",),
    unique=(("course_instance_id", "activity_id"),),
    checks=(Check("hours_nonneg", "planned_hours >= 0"),),
    foreign_keys=(
        ForeignKey(("course_instance_id",), "course_instance", ("instance_id",), "cascade"),
        ForeignKey(("activity_id",), "teaching_activity", ("activity_id",)),
    ),
))

EMPLOYEE_SALARY_HISTORY = _add(Table(
    "employee_salary_history",
    (
        Column("salary_version_id", BIGINT),
        Column("employee_id", BIGINT),
        Column("version_no", INT),
        Column("salary_hour", DEC(10, 2)),
    ),
    primary_key=("salary_version_id",),
    unique=(("employee_id", "version_no"),),
    checks=(Check("salary_positive", "salary_hour > 0"),),
    foreign_keys=(
        ForeignKey(("employee_id",), "employee", ("employee_id",), "cascade"),
    ),
    rows_unique=True,
))

ALLOCATION = _add(Table(
    "allocation",
    (
        Column("allocation_id", BIGINT),
        Column("employee_id", BIGINT),
        Column("course_instance_id", TEXT, max_length=32),
        Column("activity_id", BIGINT),
        Column("salary_version_id", BIGINT),
        Column("allocated_hours", DEC(10, 2)),
        Column("entered_at", TS),
    ),
    primary_key=("allocation_id",),
    unique=(("employee_id", "course_instance_id", "activity_id"),),
    checks=(Check("hours_nonneg", "allocated_hours >= 0"),),
    foreign_keys=(
        ForeignKey(("employee_id",), "employee", ("employee_id",)),
        ForeignKey(("course_instance_id",), "course_instance", ("instance_id",), "cascade"),
        ForeignKey(("activity_id",), "teaching_activity", ("activity_id",)),
        ForeignKey(("salary_version_id",), "employee_salary_history", ("salary_version_id",)),
    ),
    copy_key=("allocation_id",),
))

ALLOCATION_RULE = _add(Table(
    "allocation_rule",
    (Column("max_instances_per_period", INT),),
    checks=(Check("limit_positive", "max_instances_per_period >= 1"),),
))

# The day from which each salary version holds. It comes beside the model's
# tables, which no constraint ties it to.
SALARY_VERSION_START = Table(
    "salary_version_start",
    (Column("salary_version_id", BIGINT), Column("effective_from", DateType(), nullable=True)),
    primary_key=("salary_version_id",),
)

# Tables in an order where every parent precedes its children, apart from
# the department <-> employee cycle, which loading breaks in two phases.
LOAD_ORDER = (
    "teaching_activity", "derived_activity_coeffs", "course_layout",
    "course_layout_version", "course_instance", "planned_activity", "person",
    "department", "employee", "employee_salary_history", "allocation_rule",
    "allocation",
)

# The limit the instance rule falls back to when no rule row is stored.
DEFAULT_INSTANCE_LIMIT = 4
