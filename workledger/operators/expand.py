"""Pairing every row of a large table with every row of a reference table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def expand_by_reference(df: DataFrame, reference: DataFrame, alias: str) -> DataFrame:
    """Repeat each row of ``df`` once per row of ``reference``.

    The reference rows reach every row of ``df`` as one array, the value of a
    scalar subquery, and are exploded next to it: no join, no shuffle, and
    nothing read before the query runs. The output grows by the factor
    ``len(reference)``. The reference row is available as struct column
    ``alias``.
    """
    rows = reference.agg(F.collect_list(F.struct("*"))).scalar()
    return df.select("*", F.explode(rows).alias(alias))
