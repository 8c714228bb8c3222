"""How many different people asked about homes, over any period, from stored daily summaries.

A summary is a sketch of a day's visitors.  Two sketches merge into the sketch of
both days, in which a visitor of both counts once; so periods are put together
from days without reading an inquiry again.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hearth.operators.profile import HLL_LG_K
from hearth.operators.series import fill_calendar
from hearth.plans.common import listing_district

SUMMARIES = "district_id int, day date, visitors binary"


def summarise_days(inquiries: DataFrame, pages: DataFrame) -> DataFrame:
    """One sketch of the visitors for each district and day with an inquiry.

    Visitors are reduced by listing and day first, so a listing with most of the
    inquiries moves as few rows as any other.
    """
    daily = inquiries.groupBy("listing_id", F.to_date("ts").alias("day")).agg(F.hll_sketch_agg("visitor_id", HLL_LG_K).alias("visitors"))
    located = daily.join(listing_district(pages), "listing_id")
    return located.groupBy("district_id", "day").agg(F.hll_union_agg("visitors").alias("visitors"))


def visitors_between(summaries: DataFrame, first: str, last: str) -> DataFrame:
    """The number of different visitors of each district from one day to another, both included."""
    days = summaries.where(F.col("day").between(F.lit(first).cast("date"), F.lit(last).cast("date")))
    return days.groupBy("district_id").agg(F.hll_sketch_estimate(F.hll_union_agg("visitors")).alias("visitors_approx"))


def _merged(a: Column | str, b: Column | str) -> Column:
    return F.coalesce(F.hll_union(a, b), a, b)


def visitors_up_to_each_day(summaries: DataFrame, periods: Sequence[int]) -> DataFrame:
    """For each district, day and length of period, the different visitors in the days that end with it.

    Sketches of 1, 2, 4, 8... days are built from each other.  Any period is then
    covered by two of them, which may overlap: 365 days take nine merges, not 365.
    """
    by_day = Window.partitionBy("district_id").orderBy("day")  # a row for each calendar day
    spans = fill_calendar(summaries, ["district_id"], "day", "day", zero=[])
    counts, size = [], 1
    spans = spans.withColumn("span", F.col("visitors"))
    for period in sorted(periods):
        while 2 * size <= period:
            spans = spans.withColumn("span", _merged(F.col("span"), F.lag("span", size).over(by_day)))
            size *= 2
        covered = _merged(F.col("span"), F.lag("span", period - size).over(by_day)) if period > size else F.col("span")
        spans = spans.withColumn(f"in_{period}", F.hll_sketch_estimate(covered))
        counts.append(F.struct(F.lit(period).alias("period_days"), F.col(f"in_{period}").alias("visitors_approx")))
    return spans.where(F.col("visitors").isNotNull()).select("district_id", "day", F.inline(F.array(*counts)))


def visitors_any_period(spark: SparkSession, inquiries: DataFrame, pages: DataFrame, path: str, periods: Sequence[int] = (7, 30, 365)) -> DataFrame:
    """Write the daily summaries to ``path`` and answer the usual periods from there."""
    summarise_days(inquiries, pages).write.parquet(path)
    return visitors_up_to_each_day(spark.read.schema(SUMMARIES).parquet(path), periods)
