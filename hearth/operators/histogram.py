"""Equal-width histograms, as the table behind a chart."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def histogram(df: DataFrame, col: str, lo: float, hi: float, bins: int) -> DataFrame:
    """Counts in left-closed equal-width bins over [lo, hi).

    Bin 0 holds values below ``lo``; bins 1..bins the equal-width steps; bin
    ``bins + 1`` holds ``hi`` and above.  Every bin appears, empty ones with
    n = 0.  bin_lo / bin_hi are null on the open sides.
    """
    width = (hi - lo) / bins
    v = F.col(col)
    b = (
        F.when(v < lo, 0)
        .when(v >= hi, bins + 1)
        .otherwise(F.least(F.floor((v - lo) / width).cast("int") + 1, F.lit(bins)))
    )
    counts = df.where(v.isNotNull()).groupBy(b.alias("bin")).agg(F.count("*").alias("n"))
    frame = df.sparkSession.range(0, bins + 2).select(F.col("id").cast("int").alias("bin"))
    out = F.broadcast(frame).join(counts, "bin", "left")
    bin_col = F.col("bin")
    return out.select(
        bin_col,
        F.when(bin_col > 0, F.lit(lo) + (bin_col - 1) * width).cast("double").alias("bin_lo"),
        F.when(bin_col <= bins, F.lit(lo) + bin_col * width).cast("double").alias("bin_hi"),
        F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n"),
    )
