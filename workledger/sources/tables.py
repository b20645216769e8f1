"""Reading the stored tables under their declared schemas."""

from __future__ import annotations

import json
from collections.abc import Iterator
from functools import cached_property

import pandas as pd
import pyarrow as pa
from pyarrow import fs
from pyarrow.parquet import read_schema
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from workledger.model import TABLES, Table

TIGHTENED = "mandatory_columns"
TIGHTENED_SCHEMA = "table_name string, column_name string"


class SchemaMismatch(ValueError):
    """A stored column is missing or cannot be read as its declared type."""


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def _mismatches(stored: dict[str, str], declared: dict[str, str]) -> list[str]:
    return [f"{name}: missing" if name not in stored else f"{name}: stored {stored[name]}, declared {dtype}"
            for name, dtype in declared.items() if stored.get(name) != dtype]


def _part_schemas(spark: SparkSession, files: list[str], names: list[str]) -> list[dict[str, str]]:
    """The different ways in which the part ``files`` store the columns ``names``: type by name.

    Only the files' footers are read, in tasks. Where Arrow cannot open the file
    system, Spark merges the parts' schemas, also in tasks. It fails on a column
    of several types; one that only some parts lack shows as NULL in their rows.
    """
    try:
        fs.FileSystem.from_uri(files[0])
    except (pa.ArrowInvalid, OSError):
        merged = spark.read.option("mergeSchema", "true").parquet(*files).schema
        return [{f.name: f.dataType.simpleString() for f in merged}]

    def read(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            seen = set()
            for file in frame["file"]:
                system, path = fs.FileSystem.from_uri(file)
                # Arrow cannot tell whether old-style timestamps are in UTC; the table's inferred schema can.
                seen.add(json.dumps({f.name: from_arrow_type(f.type).simpleString().removesuffix("_ntz")
                                     for f in read_schema(path, filesystem=system) if f.name in names}))
            yield pd.DataFrame({"stored": sorted(seen)}, dtype="object")

    tasks = min(len(files), 4 * spark.sparkContext.defaultParallelism)
    parts = spark.createDataFrame([(file,) for file in files], "file string").repartition(tasks)
    return [json.loads(row.stored) for row in parts.mapInPandas(read, "stored string").distinct().collect()]


def read_typed(spark: SparkSession, root: str, name: str, spec: Table | None = None) -> DataFrame:
    """One table under its declared schema, without looking at its files first: the plan starts no job."""
    spec = spec or TABLES[name]
    return spark.read.schema(spec.schema).parquet(table_path(root, name)).select(*spec.column_names)


def scan_typed(spark: SparkSession, root: str, name: str,
               spec: Table | None = None) -> DataFrame:
    """One table under its declared schema, once every file is known to hold it.

    The files' own schemas are only compared with the declaration, never
    used: a column that is missing or stored under another type in any part
    file fails the job before any row is read. Columns the files hold beyond
    the declaration are left unread. Loads check raw tables in this way; jobs
    on loaded tables use :func:`read_typed`.
    """
    spec = spec or TABLES[name]
    declared = {col.name: col.dtype.simpleString() for col in spec.columns}
    try:
        table = spark.read.parquet(table_path(root, name))
    except AnalysisException as error:
        if error.getCondition() != "UNABLE_TO_INFER_SCHEMA":
            raise
        return read_typed(spark, root, name, spec)  # A table without files has no rows.
    problems = _mismatches({f.name: f.dataType.simpleString() for f in table.schema}, declared)
    files = table.inputFiles()
    if not problems and len(files) > 1:
        # Columns that the table is partitioned by stand in the folders' names, not in the files.
        folders = files[0].rsplit(f"/{name}.parquet/", 1)[-1]
        in_files = {col: dtype for col, dtype in declared.items() if f"/{col}=" not in f"/{folders}"}
        problems = sorted({problem for stored in _part_schemas(spark, files, list(in_files))
                           for problem in _mismatches(stored, in_files)})
    if problems:
        raise SchemaMismatch(f"{name}: " + "; ".join(problems))
    return read_typed(spark, root, name, spec)


def distinct_rows(df: DataFrame, spec: Table) -> DataFrame:
    """The table's distinct rows.

    A table whose feed never repeats a row is returned as is (no shuffle).
    Otherwise the rows go through one hash aggregation on all columns: it
    pre-reduces copies in each task before the shuffle, lets filters on any
    column move below it into the Parquet scan, and gives identical
    subplans that Spark computes once and reuses.
    """
    if spec.rows_unique:
        return df
    return df.distinct()


class Tables:
    """Lazy access to the distinct, typed rows of every table under a root.

    Attribute access (``t.allocation``) builds the DataFrame on first use;
    nothing is read until an action runs. ``t.raw(name)`` gives the rows as
    stored, repeats included.
    """

    def __init__(self, spark: SparkSession, root: str, overrides: dict | None = None):
        self.spark = spark
        self.root = root
        self._frames: dict[str, DataFrame] = {}
        # Given frames stand for the rows as stored; their distinct rows are
        # derived like those of a scanned table.
        self._raw: dict[str, DataFrame] = dict(overrides or {})

    def raw(self, name: str) -> DataFrame:
        if name not in self._raw:
            self._raw[name] = read_typed(self.spark, self.root, name)
        return self._raw[name]

    def get(self, name: str) -> DataFrame:
        if name not in self._frames:
            self._frames[name] = distinct_rows(self.raw(name), TABLES[name])
        return self._frames[name]

    def columns(self, name: str, *cols: str) -> DataFrame:
        """Some columns of the table's distinct rows, one output row per distinct row.

        Where equal values of a copy key mark identical rows and ``cols``
        keep that key, the projection is taken before removing copies, so
        the scan reads and the shuffle carries only those columns.
        """
        spec = TABLES[name]
        if name not in self._frames and not spec.rows_unique and spec.copy_key \
                and set(spec.copy_key) <= set(cols):
            return self.raw(name).select(*cols).distinct()
        return self.get(name).select(*cols)

    def replace(self, **frames: DataFrame) -> "Tables":
        """A view of the same tables with some replaced by given DataFrames."""
        other = Tables(self.spark, self.root)
        other._frames = dict(self._frames)
        other._raw = dict(self._raw)
        other._frames.update(frames)
        other._raw.update(frames)
        return other

    def __getattr__(self, name: str) -> DataFrame:
        if name in TABLES:
            return self.get(name)
        raise AttributeError(name)

    @cached_property
    def instance_limit(self) -> DataFrame:
        """One row, one column ``lim``: the smallest stored limit (NULL if none)."""
        return self.get("allocation_rule").agg(
            F.min("max_instances_per_period").alias("lim"))

    @cached_property
    def limit_value(self) -> int | None:
        """The smallest stored instance limit, read once per accessor."""
        return self.instance_limit.first()["lim"]

    @cached_property
    def tightened(self) -> dict[str, list[str]]:
        """Columns made mandatory after the tables were declared, by table."""
        try:
            rows = self.spark.read.schema(TIGHTENED_SCHEMA).parquet(f"{self.root}/{TIGHTENED}").collect()
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return {}
        columns: dict[str, list[str]] = {}
        for row in rows:
            columns.setdefault(row.table_name, []).append(row.column_name)
        return columns


def tighten(spark: SparkSession, folder: str, columns: list[tuple[str, str]]) -> None:
    """Record ``(table, column)`` pairs of ``folder`` as mandatory; checks of its tables obey from then on."""
    spark.createDataFrame(columns, TIGHTENED_SCHEMA).coalesce(1).write.mode("append").parquet(f"{folder}/{TIGHTENED}")
