"""What becomes of listings: sold, withdrawn or still on offer, and after how long."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hearth.functions.text import trim_lower
from hearth.operators.quantiles import add_medians
from hearth.plans.common import distinct_fetches, latest_page, month_of, price_wan, with_district_attrs
from hearth.plans.prices import clean_price_history

# Deal prices from here on were keyed in CNY instead of 10,000 CNY.
KEYED_IN_CNY = 100_000
VERSION_VALUES = ["price_wan", "district_id", "agent_id", "layout", "decoration", "description"]


def listing_ends(pages: DataFrame, withdrawals: DataFrame) -> DataFrame:
    """Per listing: district, first and last fetch, and when it left unsold.

    A withdrawal before the last fetch was undone.  A listing without a later
    one counts as on offer until the latest fetch of all pages.
    """
    seen = latest_page(pages, ["district_id"], extra=[
        F.min("fetched_at").alias("first_seen"), F.max("fetched_at").alias("last_seen")])
    final = withdrawals.join(seen.select("listing_id", "last_seen"), "listing_id").where(
        F.col("withdrawn_at") >= F.col("last_seen")).groupBy("listing_id").agg(F.min("withdrawn_at").alias("withdrawn_at"))
    latest = pages.select(F.max("fetched_at")).scalar()
    return seen.join(final, "listing_id", "left").select(
        "listing_id", "district_id", "first_seen", F.coalesce("withdrawn_at", latest).alias("unsold_until"))


def district_absorption_rate(pages: DataFrame, deals: DataFrame, withdrawals: DataFrame) -> DataFrame:
    """Deals signed per listing on the market, by district and month.

    A listing is on the market from the month of its first page to that of its
    last deal or its withdrawal.  Months with deals only have no rate.
    """
    homes = listing_ends(pages, withdrawals)
    sold = deals.groupBy("listing_id").agg(F.max("signed_at").alias("sold_at"))
    first, last = month_of("first_seen"), F.trunc(F.to_date(F.coalesce("sold_at", "unsold_until")), "month")
    months = F.when(first <= last, F.sequence(first, last, F.expr("interval 1 month")))
    keys = ["district_id", "month"]
    offered = homes.join(sold, "listing_id", "left").select("district_id", F.explode(months).alias("month"))
    offered = offered.groupBy(*keys).agg(F.count("*").alias("n_on_market"), F.lit(0).cast("long").alias("n_deals"))
    signed = deals.join(homes.select("listing_id", "district_id"), "listing_id").withColumn("month", month_of("signed_at"))
    signed = signed.groupBy(*keys).agg(F.lit(0).cast("long").alias("n_on_market"), F.count_distinct("deal_id").alias("n_deals"))
    both = offered.unionByName(signed).groupBy(*keys).agg(
        F.sum("n_on_market").alias("n_on_market"), F.sum("n_deals").alias("n_deals"))
    return both.withColumn("absorption_rate", F.when(F.col("n_on_market") > 0, F.col("n_deals") / F.col("n_on_market")))


def unsold_share_by_days_listed(pages: DataFrame, deals: DataFrame, withdrawals: DataFrame, districts: DataFrame) -> DataFrame:
    """Share of each city's listings still unsold after each number of days on which some sold.

    A product-limit estimate: a listing withdrawn or still on offer counts as
    unsold for as long as it was seen, and then no longer counts at all.
    """
    sold = deals.groupBy("listing_id").agg(F.min("signed_at").alias("sold_at"))
    homes = with_district_attrs(listing_ends(pages, withdrawals).join(sold, "listing_id", "left"), districts, ["city"])
    homes = homes.where(F.col("city").isNotNull() & (F.col("sold_at").isNull() | (F.col("sold_at") >= F.col("first_seen"))))
    days = F.timestamp_diff("DAY", F.col("first_seen"), F.coalesce("sold_at", "unsold_until")).cast("int")
    # One row per city and day from here on, however many listings a city has.
    daily = homes.groupBy("city", days.alias("days")).agg(F.count("*").alias("n"), F.count("sold_at").alias("n_sold"))
    longer = Window.partitionBy("city").orderBy(F.desc("days"))
    daily = daily.withColumn("n_at_risk", F.sum("n").over(longer)).where("n_sold > 0")
    unsold = F.product(1 - F.col("n_sold") / F.col("n_at_risk")).over(Window.partitionBy("city").orderBy("days"))
    return daily.select("city", "days", "n_at_risk", "n_sold", unsold.alias("share_unsold"))


def withdrawal_reasons_by_district(pages: DataFrame, deals: DataFrame, withdrawals: DataFrame) -> DataFrame:
    """Why listings left unsold: listings and share by reason, per district and month of leaving.

    The first notice after a listing's last page counts.  Of several at that time,
    the one stored last gives the reason.
    """
    seen = latest_page(pages, ["district_id"], extra=[F.max("fetched_at").alias("last_seen")])
    final = withdrawals.join(seen, "listing_id").where("withdrawn_at >= last_seen").join(deals, "listing_id", "left_anti")
    reason = trim_lower("reason")
    first = F.min_by(F.struct("district_id", "withdrawn_at", reason.alias("reason_key")),
                     F.struct("withdrawn_at", (-F.unix_micros(F.col("recorded_at").cast("timestamp"))).alias("stored")))
    # Notices of one listing, time and storage time differ in their reason only.
    notices = final.groupBy("listing_id", "withdrawn_at", "recorded_at").agg(F.any_value("district_id").alias("district_id"), F.max(reason).alias("reason"))
    left = notices.groupBy("listing_id").agg(first.alias("n")).select("n.district_id", month_of("n.withdrawn_at").alias("month"), "n.reason_key")
    counts = left.groupBy("district_id", "month", "reason_key").agg(F.count("*").alias("n_listings"))
    total = F.sum("n_listings").over(Window.partitionBy("district_id", "month"))  # a row for each reason
    return counts.withColumn("share", F.col("n_listings") / total)


def agent_price_cut_behaviour(price_changes: DataFrame, pages: DataFrame, deals: DataFrame) -> DataFrame:
    """Per agent: how many of their sold listings were cut in price before the sale, and by how much.

    A listing's total cut is the sum of its price drops relative to its first price.
    """
    sold = latest_page(pages, ["agent_id"]).where(F.col("agent_id").isNotNull()).join(
        deals.groupBy("listing_id").agg(F.min("signed_at").alias("sold_at")), "listing_id")
    events = clean_price_history(price_changes).join(sold.select("listing_id", "sold_at"), "listing_id")
    cut = (F.col("changed_at") < F.col("sold_at")) & (F.col("price") < F.col("prev_price"))
    cuts = events.groupBy("listing_id").agg(
        F.count_if(cut).alias("cuts"), F.sum(F.when(cut, F.col("prev_price") - F.col("price"))).alias("drop"),
        F.min_by("price", "seq").alias("first_price"))
    rows = sold.join(cuts, "listing_id", "left").withColumn(
        "total_cut", F.when(F.col("first_price") != 0, F.col("drop") / F.col("first_price")))
    stats = rows.groupBy("agent_id").agg(F.count("*").alias("n_sold"), F.count_if(F.col("cuts") > 0).alias("n_cut"))
    stats = stats.withColumn("share_cut", F.col("n_cut") / F.col("n_sold"))
    return add_medians(stats, rows, ["agent_id"], {"median_total_cut": F.col("total_cut")})


def inquiry_to_deal_conversion(inquiries: DataFrame, deals: DataFrame, days: int = 90) -> DataFrame:
    """Share of inquired listings sold within ``days``, by channel and month of their first inquiry."""
    first = inquiries.groupBy("listing_id").agg(
        F.min_by(F.struct("ts", "channel"), F.struct("ts", "inquiry_id")).alias("i")).select("listing_id", "i.ts", "i.channel")
    in_time = F.col("signed_at").between(F.col("ts"), F.col("ts") + F.make_dt_interval(F.lit(days)))
    sold = deals.join(first, "listing_id").where(in_time).select("listing_id", F.lit(True).alias("sold")).distinct()
    out = first.join(sold, "listing_id", "left").groupBy(
        trim_lower("channel").alias("channel_key"), month_of("ts").alias("month")
    ).agg(F.count("*").alias("n_listings"), F.count("sold").alias(f"n_sold_{days}d"))
    return out.withColumn("conversion", F.col(f"n_sold_{days}d") / F.col("n_listings"))


def clean_deals(deals: DataFrame) -> DataFrame:
    """Deals with prices in 10,000 CNY and a mark on those that stand.

    A listing's last contract stands; earlier ones were cancelled and signed again.
    """
    last = deals.groupBy("listing_id").agg(F.max(F.struct("signed_at", "deal_id")).alias("l"))
    last = last.select(F.col("l.deal_id").alias("deal_id"), F.lit(True).alias("last"))
    repaired = F.coalesce(F.col("deal_price") >= KEYED_IN_CNY, F.lit(False))
    return deals.join(last, "deal_id", "left").select(
        "deal_id", "listing_id", "agent_id", "signed_at",
        F.when(repaired, F.col("deal_price") / 10_000).otherwise(F.col("deal_price")).alias("price_wan"),
        repaired.alias("repaired"), F.coalesce("last", F.lit(False)).alias("stands"),
        "list_price", "area_sqm", "days_on_market", trim_lower("payment").alias("payment_key"))


def write_clean_deals(spark: SparkSession, deals: DataFrame, out_dir: str) -> DataFrame:
    """Writes standing deals to ``<out_dir>/deals_clean`` and cancelled ones to ``<out_dir>/deals_cancelled``; returns both."""
    cleaned = clean_deals(deals)
    parts = []
    for name, kept in (("deals_clean", F.col("stands")), ("deals_cancelled", ~F.col("stands"))):
        cleaned.where(kept).write.parquet(f"{out_dir}/{name}")
        parts.append(spark.read.schema(cleaned.schema).parquet(f"{out_dir}/{name}"))
    return parts[0].unionByName(parts[1])


def listing_version_history(pages: DataFrame) -> DataFrame:
    """What each listing's page showed, from when to when.

    A version is a run of fetches that show the same values; unreadable prices
    repeat the last readable one.  The last version has no end.
    """
    fetches = distinct_fetches(pages.select(
        "fetch_id", "listing_id", "fetched_at", "total_price", *VERSION_VALUES[1:])).withColumn("price_wan", price_wan())
    w = Window.partitionBy("listing_id").orderBy("fetched_at", "fetch_id")
    fetches = fetches.withColumn("price_wan", F.last("price_wan", ignorenulls=True).over(w))
    same = F.lit(True)
    for c in VERSION_VALUES:
        same = same & F.col(c).eqNullSafe(F.lag(c).over(w))
    fetches = fetches.withColumn("new", (F.row_number().over(w) == 1) | ~same)
    fetches = fetches.withColumn("version", F.count_if("new").over(w).cast("int"))
    runs = fetches.groupBy("listing_id", "version").agg(
        F.min("fetched_at").alias("valid_from"), F.count("*").alias("n_fetches"),
        F.max_by(F.struct(*VERSION_VALUES), "new").alias("v"))
    ends = F.lead("valid_from").over(Window.partitionBy("listing_id").orderBy("version"))
    return runs.select("listing_id", "version", "valid_from", ends.alias("valid_to"), "v.*", "n_fetches")
