"""What each buyer should look at next."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hearth.functions import json as J
from hearth.operators.latest import latest_per_key
from hearth.operators.topn import top_n
from hearth.plans.common import latest_page, price_wan

PAGE = 16  # homes of a price range that are looked up together
HIGHEST = 1 << 61  # a budget that buys anything


def _by_price_range(homes: DataFrame, top_level: Column) -> DataFrame:
    """``homes`` once for each range of prices that they lie in, numbered in pages, the newest first.

    The ranges of a level are 2^level wide.  Homes are counted by day and then
    numbered within each day, so a large district is sorted in many tasks.
    """
    price = F.ceil("asking_wan").alias("price")
    ranged = homes.select("*", price, F.to_date("first_seen").alias("day"), F.explode(F.sequence(F.lit(0), top_level)).alias("level"))
    # Budgets only ask for ranges with an even number.
    ranged = ranged.withColumn("range", F.expr("shiftright(price, level)")).where("range % 2 = 0")
    group = ["district_id", "level", "range"]
    days = ranged.groupBy(*group, "day").agg(F.count("*").alias("n"))
    newer = F.sum("n").over(Window.partitionBy(*group).orderBy(F.desc("day"))) - F.col("n")
    within = Window.partitionBy(*group, "day").orderBy(F.desc("first_seen"), F.desc("listing_id"))
    placed = ranged.withColumn("place", F.row_number().over(within) - 1).join(days.select(*group, "day", newer.alias("newer")), [*group, "day"])
    return placed.select(*group, F.floor((F.col("newer") + F.col("place")) / PAGE).alias("page"), "listing_id", "asking_wan", "first_seen")


def _pages(homes: Column) -> Column:
    """A row for each page that the first ``homes`` homes lie in."""
    return F.explode(F.sequence(F.lit(0).cast("long"), F.floor((homes - 1) / PAGE)))


def _newest_afforded(wishes: DataFrame, above: Column, ranged: DataFrame, n: int) -> DataFrame:
    """The newest homes for each district and budget, numbered in pages; as many as any of its buyers needs."""
    group = ["district_id", "budget_wan"]
    wanted = wishes.groupBy(*group).agg((F.max("n_asked") + n).alias("most")).select("*", above)
    wanted = wanted.withColumn("level", F.explode(F.sequence(F.lit(0), F.length(F.bin("above")) - 1))).where("shiftright(above, level) % 2 = 1")
    wanted = wanted.select(*group, "most", "level", F.expr("shiftright(above, level) - 1").alias("range"), _pages(F.col("most")).alias("page"))
    newest = Window.partitionBy(*group).orderBy(F.desc("first_seen"), F.desc("listing_id"))
    found = wanted.join(ranged, ["district_id", "level", "range", "page"]).withColumn("place", F.row_number().over(newest) - 1).where("place < most")
    return found.select(*group, F.floor(F.col("place") / PAGE).alias("page"), "place", "listing_id", "asking_wan", "first_seen")


def homes_for_each_buyer(inquiries: DataFrame, pages: DataFrame, deals: DataFrame, withdrawals: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` newest homes on offer that each buyer can afford, in districts they have asked about.

    A buyer is a visitor who has named a budget; the latest one counts.  Homes
    they asked about before are left out.  All prices up to a budget make up a
    few ranges, one for each 1 in the budget's binary digits.  Their newest homes
    are merged once for all buyers with the same budget.  A buyer then reads the
    newest ``n`` and as many more as they may know already, and never a whole
    district.
    """
    budget = J.field(J.parsed("props"), "budget_wan", "long")
    budgets = latest_per_key(inquiries.withColumn("budget_wan", budget).where("budget_wan > 0"), ["visitor_id"], ["ts", "inquiry_id"], ["budget_wan"])
    seen = latest_page(pages, ["district_id", "total_price"], extra=[F.min("fetched_at").alias("first_seen"), F.max("fetched_at").alias("last_seen")])
    gone = withdrawals.select(F.col("listing_id").alias("gone_id"), "withdrawn_at")
    offers = seen.join(deals, "listing_id", "left_anti").join(
        gone, (F.col("listing_id") == F.col("gone_id")) & (F.col("withdrawn_at") >= F.col("last_seen")), "left_anti")
    offers = offers.select("district_id", "listing_id", price_wan().alias("asking_wan"), "first_seen").where(f"asking_wan > 0 and asking_wan <= {HIGHEST}")

    asked = inquiries.select("visitor_id", "listing_id").distinct()
    wishes = asked.join(seen.select("listing_id", "district_id"), "listing_id").groupBy("visitor_id", "district_id").agg(F.count("*").alias("n_asked"))
    wishes = wishes.join(budgets, "visitor_id")
    above = (F.least("budget_wan", F.lit(HIGHEST)) + 1).alias("above")
    top_level = budgets.select((F.length(F.bin(F.max(above))) - 1).alias("level")).scalar()
    afforded = _newest_afforded(wishes, above, _by_price_range(offers, top_level), n)
    wishes = wishes.withColumn("page", _pages(F.col("n_asked") + n))
    suited = wishes.join(afforded, ["district_id", "budget_wan", "page"]).where(F.col("place") < F.col("n_asked") + n)
    suited = suited.select("visitor_id", "listing_id", "budget_wan", "asking_wan", "first_seen").join(asked, ["visitor_id", "listing_id"], "left_anti")
    best = top_n(suited, n, [F.desc("first_seen"), F.desc("listing_id")], by=["visitor_id"])
    return best.select("visitor_id", "rank", "listing_id", "budget_wan", "asking_wan")
