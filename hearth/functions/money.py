"""Exact money sums.

Prices are stored as doubles holding whole cents.  Summing doubles depends
on row order, so totals are summed as decimals and only the result is
turned back into a double.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

CENTS = "decimal(30,2)"


def cents_sum(c: Column | str) -> Column:
    """Sum exact to the cent, as a double; null when there are no values."""
    col = F.col(c) if isinstance(c, str) else c
    return F.sum(col.cast(CENTS)).cast("double")


def cents_sum_or_zero(c: Column | str) -> Column:
    return F.coalesce(cents_sum(c), F.lit(0.0))
