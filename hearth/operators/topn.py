"""First rows overall or per group under a total order."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_n(df: DataFrame, n: int, order: Sequence[Column], by: Sequence[str] = (), rank: str = "rank") -> DataFrame:
    """The first ``n`` rows per group (or overall) with a 1-based ``rank``.

    ``order`` must be a total order (end it with a unique key).  Overall,
    each partition keeps its own first ``n`` before a single merge, so only
    n rows per partition move; per group, rows are ranked with a window.
    """
    if by:
        w = Window.partitionBy(*by).orderBy(*order)
        return df.withColumn(rank, F.row_number().over(w)).where(F.col(rank) <= n)
    head = df.orderBy(*order).limit(n)
    # At most n rows reach this window.
    return head.withColumn(rank, F.row_number().over(Window.orderBy(*order)))
