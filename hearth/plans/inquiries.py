"""Buyer inquiries: cleaning, channels, words and daily series."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearth.functions import json as J
from hearth.functions.text import trim_lower
from hearth.operators.joins import share_of_total
from hearth.operators.profile import HLL_LG_K
from hearth.operators.series import fill_calendar, rolling
from hearth.operators.words import word_counts

INQUIRY_COLUMNS = ["inquiry_id", "listing_id", "visitor_id", "ts", "channel", "message", "props"]


def dedupe_inquiries(inquiries: DataFrame) -> DataFrame:
    """One row per inquiry_id, all columns as stored.

    Repeated rows are identical; should they ever differ, the earliest ts
    wins, then the smallest message in binary order (null last), and the
    remaining columns break any further tie.  An aggregation, so repeats
    merge on the map side.
    """
    order = F.struct(
        "ts", F.col("message").isNull(), "message", "listing_id", "visitor_id",
        F.col("channel").isNull(), "channel", F.col("props").isNull(), "props",
    )
    rest = [c for c in INQUIRY_COLUMNS if c != "inquiry_id"]
    picked = inquiries.groupBy("inquiry_id").agg(F.min_by(F.struct(*rest), order).alias("r"))
    return picked.select("inquiry_id", *[F.col(f"r.{c}").alias(c) for c in rest])


def distinct_inquiries(inquiries: DataFrame) -> DataFrame:
    return inquiries.dropDuplicates(["inquiry_id"])


def channel_value_counts(inquiries: DataFrame) -> DataFrame:
    """Inquiries per stored channel value and per normalized channel, with shares."""
    per_value = distinct_inquiries(inquiries.select("inquiry_id", "channel")).groupBy("channel").agg(
        F.count("*").alias("n")
    ).withColumn("channel_key", trim_lower("channel"))
    per_key = per_value.groupBy(F.col("channel_key").alias("_k")).agg(F.sum("n").cast("bigint").alias("key_n"))
    out = per_value.join(per_key, F.col("channel_key").eqNullSafe(F.col("_k")), "left")
    return out.select("channel", "channel_key", "n", share_of_total("n", per_value).alias("share"), "key_n")


def extract_inquiry_props(inquiries: DataFrame) -> DataFrame:
    """Device, budget and first-home flag from the JSON props; malformed JSON gives nulls."""
    v = J.parsed("props")
    return distinct_inquiries(inquiries.select("inquiry_id", "props")).select(
        "inquiry_id",
        J.field(v, "device", "string").alias("device"),
        J.field(v, "budget_wan", "int").alias("budget_wan"),
        J.field(v, "first_home", "boolean").alias("first_home"),
        J.is_object(v).alias("props_ok"),
    )


def inquired_and_sold_listings(inquiries: DataFrame, deals: DataFrame) -> DataFrame:
    """Listings that drew inquiries and were sold, with counts and first dates of each."""
    asked = distinct_inquiries(inquiries.select("inquiry_id", "listing_id", "ts")).groupBy("listing_id").agg(
        F.count("*").alias("n_inquiries"), F.min("ts").alias("first_inquiry_at")
    )
    sold = deals.groupBy("listing_id").agg(
        F.count("*").alias("n_deals"), F.min("signed_at").alias("first_deal_at")
    )
    return asked.join(sold, "listing_id", "inner").select(
        "listing_id", "n_inquiries", "n_deals", "first_inquiry_at", "first_deal_at"
    )


def inquiry_message_word_counts(inquiries: DataFrame) -> DataFrame:
    """Word frequencies of inquiry messages per normalized channel."""
    msgs = distinct_inquiries(inquiries.select("inquiry_id", "channel", "message")).select(
        trim_lower("channel").alias("channel_key"), "message"
    )
    return word_counts(msgs, "message", by=["channel_key"])


def daily_inquiries(inquiries: DataFrame) -> DataFrame:
    """Daily inquiries and distinct visitors per normalized channel, gap-filled with zeros."""
    keyed = distinct_inquiries(inquiries.select("inquiry_id", "channel", "visitor_id", "ts")).select(
        trim_lower("channel").alias("channel_key"), F.to_date("ts").alias("day"), "visitor_id"
    )
    keys = ["channel_key", "day"]
    daily = keyed.groupBy(*keys).agg(F.count("*").alias("n"), F.count_distinct("visitor_id").alias("n_visitors"))
    return fill_calendar(daily, ["channel_key"], "day", "day", zero=["n", "n_visitors"])


def daily_inquiries_gap_filled(inquiries: DataFrame) -> DataFrame:
    return daily_inquiries(inquiries)


def rolling_daily_inquiries(inquiries: DataFrame) -> DataFrame:
    """Seven-day trailing mean, running total and day-over-day change per channel."""
    daily = daily_inquiries(inquiries).select("channel_key", "day", "n")
    out = rolling(daily, ["channel_key"], "day", "n", 7)
    return out.select(
        "channel_key", "day", "n", "avg7",
        F.col("running_total").cast("bigint").alias("running_total"),
        F.col("change").cast("bigint").alias("change"),
    )


def approx_distinct_visitors_per_listing(inquiries: DataFrame) -> DataFrame:
    """Exact inquiry count and sketch-estimated distinct visitors per listing.

    The HLL sketch keeps small visitor sets exactly and large ones in fixed
    memory, and sketches merge across partitions, so a listing with a huge
    audience costs no more than a few kilobytes per task.
    """
    per_listing = distinct_inquiries(inquiries.select("inquiry_id", "listing_id", "visitor_id"))
    return per_listing.groupBy("listing_id").agg(
        F.count("*").alias("n_inquiries"),
        F.hll_sketch_estimate(F.hll_sketch_agg("visitor_id", HLL_LG_K)).alias("visitors_approx"),
    )
