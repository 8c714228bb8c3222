"""Cleaning operators: group-median fill, outlier flags, scaling."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearth.operators.describe import APPROX_ACCURACY
from hearth.operators.quantiles import exact_quantiles


def fill_with_group_median(
    df: DataFrame, col: str, by: Sequence[str], filled: str, flag: str, median_col: str | None = None
) -> DataFrame:
    """Fill nulls of ``col`` with the interpolated median of its group.

    The group medians are exact (:func:`exact_quantiles`) and joined back;
    a null group key matches nothing, so such rows keep their nulls.  A
    group whose values are all null stays null.
    """
    med_name = median_col or f"_{col}_median"
    medians = exact_quantiles(df, by, col, [0.5]).select(*by, F.col("q0").alias(med_name))
    out = df.join(medians, list(by), "left")
    out = out.withColumn(filled, F.coalesce(F.col(col), F.col(med_name))).withColumn(
        flag, F.col(col).isNull() & F.col(filled).isNotNull()
    )
    return out if median_col else out.drop(med_name)


def flag_outliers(
    df: DataFrame, col: str, by: Sequence[str], k: float = 1.5, approx: bool = False
) -> DataFrame:
    """Add q1, q3 and ``outlier``: value strictly outside [q1 - k*IQR, q3 + k*IQR].

    Quartiles are per group, exact with linear interpolation or, with
    ``approx``, from a quantile sketch (rank error at most n / 10,000).
    """
    probs = [0.25, 0.75]
    if approx:
        q = F.percentile_approx(col, probs, APPROX_ACCURACY).alias("_q")
        bounds = df.groupBy(*by).agg(q).select(
            *by, F.col("_q")[0].cast("double").alias("q1"), F.col("_q")[1].cast("double").alias("q3")
        )
    else:
        bounds = exact_quantiles(df, by, col, probs).select(*by, F.col("q0").alias("q1"), F.col("q1").alias("q3"))
    iqr = F.col("q3") - F.col("q1")
    out = df.join(bounds, list(by), "left")
    return out.withColumn(
        "outlier",
        (F.col(col) < F.col("q1") - k * iqr) | (F.col(col) > F.col("q3") + k * iqr),
    )


def standardize(df: DataFrame, col: str, by: Sequence[str]) -> DataFrame:
    """Add ``z`` (z-score, sample sd) and ``minmax`` scaling of ``col`` per group.

    Zero or undefined spread gives null rather than a division error.
    """
    stats = df.groupBy(*by).agg(
        F.avg(col).alias("_mean"),
        F.stddev_samp(col).alias("_sd"),
        F.min(col).alias("_min"),
        F.max(col).alias("_max"),
    )
    out = df.join(stats, list(by), "left")
    v = F.col(col)
    z = F.when(F.col("_sd") != 0, (v - F.col("_mean")) / F.col("_sd"))
    mm = F.when(F.col("_max") != F.col("_min"), (v - F.col("_min")) / (F.col("_max") - F.col("_min")))
    return out.withColumn("z", z).withColumn("minmax", mm).drop("_mean", "_sd", "_min", "_max")
