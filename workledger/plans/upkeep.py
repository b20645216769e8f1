"""Keeping the database fit: removing what is no longer needed, and copies that can be shared."""

from __future__ import annotations

import secrets

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from workledger.model import TABLES
from workledger.operators.loading import assign_surrogate_ids
from workledger.operators.references import columns_of_key, deletable, with_new_keys, without_rows
from workledger.plans.maintenance import table_folder, write_table, write_tables
from workledger.session import checkpointed, new_output_dir
from workledger.sources.tables import Tables

#: The tables whose rows serve others: they go once nothing needs them.
SERVING = ("employee", "person", "department", "course_layout", "course_layout_version")


def outdated(t: Tables, first_year: int) -> dict[str, DataFrame]:
    """The course instances before ``first_year``, and all rows that only serve others."""
    old = t.course_instance.where(F.col("study_year") < F.lit(first_year)).select("instance_id")
    return {"course_instance": old, **{name: t.get(name) for name in SERVING}}


def purge(t: Tables, first_year: int, out: str) -> DataFrame:
    """Write the tables with only what the years from ``first_year`` on need; the keys of the serving rows that went."""
    going = deletable(t, outdated(t, first_year))
    write_tables(t, out, without_rows(t, going))
    keys = [going[name].select(F.lit(name).alias("table_name"), F.col(TABLES[name].primary_key[0]).cast("string").alias("row_key"))
            for name in SERVING]
    deleted = keys[0]
    for more in keys[1:]:
        deleted = deleted.unionByName(more)
    return deleted.distinct()


def run_retention_purge(spark: SparkSession, root: str) -> DataFrame:
    """Keep only the study years from 2026 on."""
    return purge(Tables(spark, root), 2026, new_output_dir(spark, "retention_purge"))


#: The keys by which people and courses can be recognised, and a letter that starts their new text values.
KINDS = {"person": ("person", "personal_number", "P"), "employee": ("employee", "employee_id", None),
         "course": ("course_layout", "course_code", "C"), "instance": ("course_instance", "instance_id", "I")}


def new_keys(t: Tables, kind: str, secret: str) -> DataFrame:
    """``(old, new)`` for each value of a kind of key, also where only a reference without parent has it.

    The values are numbered in the order of their digests with ``secret``, so that neither a
    value nor its place tells the old one. Numbers start after the largest that is taken.
    """
    table, column, letter = KINDS[kind]
    old = None
    for name, place in columns_of_key(table, column):
        values = t.raw(name).select(F.col(place).alias("old")).where("old is not null").distinct()
        old = values if old is None else old.unionByName(values)
    old = checkpointed(old.distinct())
    taken: Column = F.col("old") if letter is None else F.when(
        F.col("old").rlike(rf"\A{letter}[0-9]{{15}}\z"), F.substring("old", 2, 15).cast("bigint"))
    last = max(old.agg(F.max(taken)).first()[0] or 0, 0)
    hidden = F.sha2(F.concat(F.lit(secret), F.col("old").cast("string")), 256)
    numbered = assign_surrogate_ids(old.withColumn("place", hidden), ["place"], "new", last)
    return numbered.select("old", "new" if letter is None else F.concat(
        F.lit(letter), F.lpad(F.col("new").cast("string"), 15, "0")).alias("new"))


def pseudonymised(t: Tables, maps: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """All tables with new keys, and persons without personal data."""
    tables = with_new_keys(t, {KINDS[kind][:2]: values for kind, values in maps.items()})
    tables["person"] = tables["person"].withColumns({
        "first_name": F.lit("Person"), "last_name": F.col("personal_number"),
        "email": F.concat("personal_number", F.lit("@example.org")), "phone_number": F.lit("000"), "address": F.lit("withheld")})
    return tables


def run_pseudonymised_copy(spark: SparkSession, root: str) -> DataFrame:
    """Write a copy to share under ``copy``; return the map of keys, which is kept apart under ``map``."""
    t, out = Tables(spark, root), new_output_dir(spark, "pseudonymised_copy")
    secret = secrets.token_hex(32)
    maps = {kind: write_table(new_keys(t, kind, secret), f"{out}/map/{kind}.parquet") for kind in KINDS}
    for name, rows in pseudonymised(t, maps).items():
        write_table(rows, table_folder(f"{out}/copy", name), TABLES[name])
    keys = None
    for kind, values in maps.items():
        part = values.select(F.lit(kind).alias("kind"), F.col("old").cast("string").alias("old_key"), F.col("new").cast("string").alias("new_key"))
        keys = part if keys is None else keys.unionByName(part)
    return keys
