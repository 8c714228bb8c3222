"""Exact quantiles per group without gathering a group in one task.

Spark's ``percentile`` keeps every distinct value of a group in one task's
memory.  Here equal values are counted first and put into slices by their
magnitude: 512 to each doubling.  Slice sizes give every slice its offset within
the group, and running totals in a slice give each value its ranks.  A value's
slice depends on nothing but the value, so one that is far too large takes a slice
of its own, and the result is the same however Spark partitions or recomputes the
rows.  It equals ``percentile`` (linear interpolation between the closest ranks).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hearth.operators.joins import join_null_safe

SLICES_PER_DOUBLING = 512
FURTHEST = 1_100 * SLICES_PER_DOUBLING  # doubles span fewer doublings on either side of 1


def _slice(v: Column) -> Column:
    """A number that never falls as ``v`` rises."""
    size = F.greatest(F.lit(1), FURTHEST + F.floor(F.log2(F.abs(v)) * SLICES_PER_DOUBLING))
    size = F.when(F.isnan(v) | (F.abs(v) == float("inf")), F.lit(2 * FURTHEST)).otherwise(size)
    return F.when(v == 0, F.lit(0)).when(v < 0, -size).otherwise(size).cast("long")


def exact_quantiles(df: DataFrame, by: Sequence[str], col: str, probs: Sequence[float], prefix: str = "q") -> DataFrame:
    """One row per group with a non-null value: ``<prefix>0``, ``<prefix>1``... for ``probs``.

    Groups whose values are all null are absent; join the result back with
    a left join to keep them.
    """
    by = list(by)
    values = df.select(*by, F.col(col).cast("double").alias("_v")).where(F.col("_v").isNotNull())
    counts = values.groupBy(*by, "_v").agg(F.count("*").alias("_c"))
    sliced = counts.withColumn("_s", _slice(F.col("_v")))
    group_w = Window.partitionBy(*by)
    # One row per filled slice: a bounded number per group, however large the group.
    offsets = sliced.groupBy(*by, "_s").agg(F.sum("_c").alias("_m")).select(
        *by, "_s",
        (F.sum("_m").over(group_w.orderBy("_s")) - F.col("_m")).alias("_off"),
        F.sum("_m").over(group_w).alias("_n"),
    )
    upto = F.sum("_c").over(Window.partitionBy(*by, "_s").orderBy("_v"))
    ranked = join_null_safe(sliced.withColumn("_upto", upto), offsets, [*by, "_s"], "inner")
    ranked = ranked.withColumn("_last", F.col("_off") + F.col("_upto") - 1)
    has = lambda rank: rank.between(F.col("_last") - F.col("_c") + 1, F.col("_last"))
    wanted = F.lit(False)
    for p in probs:
        pos = F.lit(float(p)) * (F.col("_n") - 1)
        wanted = wanted | has(F.floor(pos)) | has(F.ceil(pos))
    picked = ranked.where(wanted)
    aggs = []
    for i, p in enumerate(probs):
        pos = F.lit(float(p)) * (F.col("_n") - 1)
        lo_v = F.max(F.when(has(F.floor(pos)), F.col("_v")))
        hi_v = F.max(F.when(has(F.ceil(pos)), F.col("_v")))
        frac = F.max(pos - F.floor(pos))
        aggs.append(F.when(frac == 0, lo_v).otherwise(lo_v + (hi_v - lo_v) * frac).alias(f"{prefix}{i}"))
    return picked.groupBy(*by).agg(*aggs)


def add_medians(stats: DataFrame, rows: DataFrame, by: Sequence[str], medians: dict) -> DataFrame:
    """Left-join exact medians of ``rows`` per group onto the per-group ``stats``.

    ``medians`` maps an output name to a column expression over ``rows``; all are
    found in one pass.  Groups without a non-null value get null.
    """
    by = list(by)
    measures = F.array(*[F.struct(F.lit(i).alias("_i"), expr.cast("double").alias("_m")) for i, expr in enumerate(medians.values())])
    found = exact_quantiles(rows.select(*by, F.inline(measures)), [*by, "_i"], "_m", [0.5])
    wide = found.groupBy(*by).agg(*[F.max(F.when(F.col("_i") == i, F.col("q0"))).alias(name) for i, name in enumerate(medians)])
    return join_null_safe(stats, wide, by, "left")
