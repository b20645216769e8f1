"""Column functions shared by the jobs: exact decimals, periods, small-side joins."""

from workledger.functions.decimals import exact_sum, round2
from workledger.functions.periods import period_end, period_start

__all__ = ["exact_sum", "period_end", "period_start", "round2"]
