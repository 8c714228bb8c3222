"""Nearest-neighbour join on one number."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def join_nearest(left: DataFrame, right: DataFrame, by: Sequence[str], value: str, other: str, k: int,
                 order: Sequence[Column], decimals: int = 2, gap: str = "gap") -> DataFrame:
    """Each row of ``left`` with the ``k`` rows of ``right`` whose ``other`` is nearest to its ``value``.

    Only rows equal in the columns ``by`` meet; null keys and null values meet
    nothing.  ``gap`` is the distance rounded to ``decimals``, smaller ones come
    first, and ``order`` decides between equal ones.  ``rank`` starts at 1.

    The numbers of ``right`` are put into cells as wide as the rounding.  A value
    only has to look at the ``k + 1`` filled cells on either side of it, and only
    at the ``k`` best rows of each number there.  What is sorted for a key is one
    row for each filled cell, so its size depends on the range of the numbers and
    not on the number of rows, however many a key has.
    """
    by = list(by)
    cell = lambda c: F.floor(F.col(c) * 10**decimals)
    present = lambda *columns: [F.col(c).isNotNull() & ~F.isnan(F.col(c).cast("double")) if c in (value, other) else F.col(c).isNotNull() for c in columns]
    rows = right
    for condition in present(*by, other):
        rows = rows.where(condition)
    fields = [c for c in right.columns if c not in by]
    best = Window.partitionBy(*by, other).orderBy(*order)
    cells = rows.withColumn("_r", F.row_number().over(best)).where(F.col("_r") <= k).groupBy(*by, cell(other).alias("_cell")).agg(
        F.collect_list(F.struct(*fields)).alias("_rows"))

    values = left.select(*by, value)
    for condition in present(*by, value):
        values = values.where(condition)
    values = values.distinct()
    # Filled cells are numbered in order; a value gets the number of the last one that isn't above it.
    line = cells.select(*by, "_cell", F.lit(None).cast("double").alias(value), F.lit(1).alias("_filled")).unionByName(
        values.select(*by, cell(value).alias("_cell"), value, F.lit(0).alias("_filled")))
    line = line.withColumn("_at", F.sum("_filled").over(Window.partitionBy(*by).orderBy("_cell", F.desc("_filled"))))
    near = line.where("_filled = 0").select(*by, value, F.explode(F.sequence(F.col("_at") - k, F.col("_at") + k + 1)).alias("_at"))
    cells = cells.join(line.where("_filled = 1").select(*by, "_cell", "_at"), [*by, "_cell"])
    pairs = near.join(cells.select(*by, "_at", "_rows"), [*by, "_at"]).select(*by, value, F.inline("_rows"))
    pairs = pairs.withColumn(gap, F.round(F.abs(F.col(value) - F.col(other)), decimals))
    nearest = Window.partitionBy(*by, value).orderBy(gap, *order)
    pairs = pairs.withColumn("rank", F.row_number().over(nearest)).where(F.col("rank") <= k)
    return left.join(pairs, [*by, value])
