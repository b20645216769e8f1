"""Calendar bounds of study periods.

Period Pq of year Y runs from the first day of month 3q-2 of Y, 00:00 UTC,
to the first day of month 3q+1 (January of Y+1 for P4), end excluded.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _quarter(period: Column) -> Column:
    # Only the exact codes P1..P4 have calendar bounds; others give NULL.
    return (F.when(period == "P1", 1).when(period == "P2", 2)
            .when(period == "P3", 3).when(period == "P4", 4))


def period_start(year: Column, period: Column) -> Column:
    """First instant of the period, as a UTC timestamp (NULL if not P1-P4)."""
    q = _quarter(period)
    return F.make_timestamp(year, q * 3 - 2, F.lit(1), F.lit(0), F.lit(0),
                            F.lit(0), F.lit("UTC"))


def period_end(year: Column, period: Column) -> Column:
    """First instant after the period, as a UTC timestamp (NULL if not P1-P4)."""
    q = _quarter(period)
    month = q * 3 + 1
    return F.make_timestamp(
        F.when(month > 12, year + 1).otherwise(year),
        F.when(month > 12, F.lit(1)).otherwise(month),
        F.lit(1), F.lit(0), F.lit(0), F.lit(0), F.lit("UTC"))
