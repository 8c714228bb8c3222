"""Join helpers: null-safe keys, constant-row totals and time-interval lookups."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def join_null_safe(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner") -> DataFrame:
    """Equi-join on ``keys`` where a null key matches a null key.

    Used to join two aggregates of the same data, in which a null group is
    a group like any other.
    """
    renamed = right.select(*[F.col(c).alias(f"_r_{c}") if c in keys else F.col(c) for c in right.columns])
    cond = [F.col(k).eqNullSafe(F.col(f"_r_{k}")) for k in keys]
    return left.join(renamed, cond, how).drop(*[f"_r_{k}" for k in keys])


def share_of_total(count_col: str, counts: DataFrame) -> Column:
    """``count_col`` divided by its total over ``counts`` (a scalar subquery)."""
    total = counts.select(F.sum(count_col)).scalar()
    return F.col(count_col) / total


def _month_starts(start: Column, end: Column) -> Column:
    first = F.trunc(start, "month")
    last = F.trunc(end, "month")
    return F.sequence(first, last, F.expr("interval 1 month"))


def interval_lookup(
    probes: DataFrame,
    intervals: DataFrame,
    key: str,
    probe_time: str,
    start: str,
    end: str,
    how: str = "inner",
    last: Column | None = None,
) -> DataFrame:
    """Attach to each probe the interval ``[start, end)`` of its key containing ``probe_time``.

    ``end`` null means open-ended; intervals of one key must not overlap.
    With ``how="left"`` probes outside every interval are kept with nulls.

    Intervals are exploded into the calendar months they touch, an open one up
    to ``last``, and joined on (key, month).  ``last`` is a date that no probe
    exceeds; without it, the latest probe is looked up first, which reads them twice.  So a probe meets only the
    few intervals of its own month, and a key with very many probes is spread
    over many join keys.
    """
    if how not in ("inner", "left"):
        raise ValueError("how must be 'inner' or 'left'")
    iv_cols = [c for c in intervals.columns if c != key]
    clash = set(iv_cols) & set(probes.columns)
    if clash:
        raise ValueError(f"interval columns clash with probe columns: {sorted(clash)}")

    last = probes.select(F.max(F.to_date(probe_time))).scalar() if last is None else last
    begins = F.to_date(start)
    ends = F.coalesce(F.to_date(end), F.greatest(begins, last))
    monthly = intervals.withColumn("_bucket", F.explode(_month_starts(begins, ends))).select(
        F.col(key).alias("_k"), F.col("_bucket").alias("_b"), *[F.col(c).alias(f"_i_{c}") for c in iv_cols]
    )
    t = F.col(probe_time)
    within = (t >= F.col(f"_i_{start}")) & (F.col(f"_i_{end}").isNull() | (t < F.col(f"_i_{end}")))
    out = probes.withColumn("_bucket", F.trunc(F.to_date(t), "month")).join(
        monthly, (F.col(key) == F.col("_k")) & (F.col("_bucket") == F.col("_b")) & within, how
    )
    return out.select(*probes.columns, *[F.col(f"_i_{c}").alias(c) for c in iv_cols])
