"""Exact decimal helpers.

Measures are built from decimals only (never Python floats), rounded per
row to two places with halves away from zero, then summed exactly.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def round2(col: Column, precision: int = 12) -> Column:
    """Round a decimal to 2 places, halves away from zero, as decimal(p,2).

    ANSI mode makes an overflow of the target type an error rather than NULL.
    """
    return F.round(col, 2).cast(f"decimal({precision},2)")


def exact_sum(col: Column | str) -> Column:
    """Sum of a scale-2 decimal, widened to decimal(38,2) so it cannot overflow."""
    c = F.col(col) if isinstance(col, str) else col
    return F.sum(c).cast("decimal(38,2)")
