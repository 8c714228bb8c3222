"""Time series: calendar gap filling and trailing windows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

STEPS = {"day": "interval 1 day", "month": "interval 1 month"}


def fill_calendar(
    counts: DataFrame, keys: Sequence[str], period: str, unit: str, zero: Sequence[str]
) -> DataFrame:
    """Complete a per-key series of periods from each key's first to last period.

    ``counts`` has one row per key and ``period`` (a date: the day, or the
    first day of the month).  Missing periods are added with the ``zero``
    columns set to 0.  The calendar of one key is bounded by its own time
    span, not by the data volume.
    """
    span = counts.groupBy(*keys).agg(F.min(period).alias("_lo"), F.max(period).alias("_hi"))
    calendar = span.select(
        *keys, F.explode(F.sequence("_lo", "_hi", F.expr(STEPS[unit]))).alias(period)
    )
    out = calendar.join(counts, [*keys, period], "left")
    for c in zero:
        out = out.withColumn(c, F.coalesce(F.col(c), F.lit(0).cast(counts.schema[c].dataType)))
    return out.select(*counts.columns)


def rolling(
    df: DataFrame, by: Sequence[str], order: str, col: str, size: int
) -> DataFrame:
    """Add the trailing mean over ``size`` rows, the running total and the change from the previous row.

    ``by`` must name at least one column: a window without a partition key
    would run in a single task.
    """
    if not by:
        raise ValueError("rolling needs at least one partition column")
    w = Window.partitionBy(*by).orderBy(order)
    return (
        df.withColumn(f"avg{size}", F.avg(col).over(w.rowsBetween(-(size - 1), Window.currentRow)))
        .withColumn("running_total", F.sum(col).over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
        .withColumn("change", F.col(col) - F.lag(col).over(w))
    )
