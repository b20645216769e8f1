"""Reading input tables and storing intermediate ones where every executor can read them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from workledger.session import new_output_dir


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One table of ``folder``, by any path that Spark can read."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def stored(df: DataFrame, job: str) -> DataFrame:
    """``df`` written once as Parquet to the session's shared folder and read back.

    This cuts the lineage, so a lost executor costs only the stage at hand,
    and a costly text pass runs once however often its result is used.
    """
    path = new_output_dir(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def hashed_sample(df: DataFrame, rows: int) -> DataFrame:
    """``rows`` distinct rows, or all if there are fewer, chosen by a hash of all columns: the same ones in every run.

    Meant for fitting models on a bounded number of examples. A first filter
    on the hash keeps nearly all other rows out of the final ordering. It is
    set by the number of distinct rows: rows that share an id, or have none,
    differ in their text, and equal ones can neither fill nor empty the sample.
    """
    value = F.xxhash64(F.lit("sample"), *df.columns)
    distinct = max(df.agg(F.approx_count_distinct(value, 0.02)).first()[0], 1)
    place = F.pmod(value, F.lit(1 << 30))
    bound = int((1 << 30) * min(1.0, (1.2 * rows + 50) / distinct))
    return df.where(place < bound).distinct().orderBy(place, *df.columns).limit(rows)


def lower_ascii(text: Column) -> Column:
    """``text`` with A-Z in lower case and every other character as it is."""
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
