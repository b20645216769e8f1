"""Turning rows of text into rows of a table's declared types, with a reason for every field that has no value there."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, TimestampType

from workledger.model import Table


def _value(text: Column, column) -> Column:
    """The value of a text in the column's type, NULL if it has none. Decimals are rounded, halves away from zero."""
    if isinstance(column.dtype, StringType):
        return text if column.max_length is None else F.when(F.char_length(text) <= column.max_length, text)
    if isinstance(column.dtype, TimestampType):
        # Times are in UTC, whatever the session's zone.
        return F.concat(text, F.lit("Z")).try_cast(column.dtype)
    return F.trim(text).try_cast(column.dtype)


def typed_rows(rows: DataFrame, spec: Table) -> DataFrame:
    """Each row of text as ``typed`` (its values) and ``reasons`` (one for each bad field, by column name).

    A NULL field is never bad; whether a column may be NULL is for the load's checks to say.
    """
    values = {c.name: _value(F.col(c.name), c) for c in spec.columns}
    reasons = [F.when(F.col(c.name).isNotNull() & values[c.name].isNull(), F.struct(
        F.lit(c.name).alias("column_name"), F.concat(F.lit("'"), F.col(c.name), F.lit(
            f"' is no {c.dtype.simpleString()}" + (f" of up to {c.max_length} characters" if c.max_length else ""))).alias("reason")))
        for c in spec.columns]
    return rows.select("*", F.struct(*[value.alias(name) for name, value in values.items()]).alias("typed"),
                       F.array_compact(F.array(*reasons)).alias("reasons"))
