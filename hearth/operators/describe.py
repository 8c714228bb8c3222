"""Summary statistics per group: count, mean, spread and quartiles."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearth.operators.joins import join_null_safe
from hearth.operators.quantiles import exact_quantiles

QUARTILES = [0.25, 0.5, 0.75]
# percentile_approx accuracy: rank error at most n / ACCURACY.
APPROX_ACCURACY = 10_000


def quantiles(col: str, probs: Sequence[float], approx: bool = False):
    """Array of quantiles: exact with linear interpolation, or approximate."""
    if approx:
        return F.percentile_approx(F.col(col), list(probs), APPROX_ACCURACY)
    return F.percentile(F.col(col), list(probs))


def describe(
    df: DataFrame, measures: Sequence[str], by: Sequence[str] = (), approx: bool = False
) -> DataFrame:
    """One row per group and measure: n, mean, stddev, min, q1, median, q3, max.

    Nulls are ignored.  Count, mean, spread and extremes of all measures
    are aggregated in one pass over the groups and the small result is
    unpivoted to one row per measure.  Exact quartiles come from
    :func:`exact_quantiles`, which never gathers a group in one task; with
    ``approx`` they come from a quantile sketch in the same pass, with a
    rank error of at most n / 10,000.
    """
    aggs = []
    for i, m in enumerate(measures):
        aggs += [
            F.count(m).alias(f"n{i}"),
            F.avg(m).alias(f"mean{i}"),
            F.stddev_samp(m).alias(f"sd{i}"),
            F.min(m).alias(f"min{i}"),
            F.max(m).alias(f"max{i}"),
        ]
        if approx:
            aggs.append(quantiles(m, QUARTILES, approx=True).alias(f"q{i}"))
    wide = df.groupBy(*by).agg(*aggs)
    rows = F.explode(
        F.array(*[
            F.struct(
                F.lit(m).alias("measure"),
                F.col(f"n{i}").alias("n"),
                F.col(f"mean{i}").cast("double").alias("mean"),
                F.col(f"sd{i}").alias("stddev"),
                F.col(f"min{i}").cast("double").alias("min"),
                *(
                    [F.col(f"q{i}")[j].cast("double").alias(name) for j, name in enumerate(("q1", "median", "q3"))]
                    if approx else []
                ),
                F.col(f"max{i}").cast("double").alias("max"),
            )
            for i, m in enumerate(measures)
        ])
    )
    stats = wide.select(*by, rows.alias("r")).select(*by, "r.*")
    if approx:
        return stats
    long = df.unpivot(list(by), list(measures), "measure", "_value")
    quart = exact_quantiles(long, [*by, "measure"], "_value", QUARTILES).select(
        *by, "measure", F.col("q0").alias("q1"), F.col("q1").alias("median"), F.col("q2").alias("q3")
    )
    out = join_null_safe(stats, quart, [*by, "measure"], "left")
    return out.select(*by, "measure", "n", "mean", "stddev", "min", "q1", "median", "q3", "max")
