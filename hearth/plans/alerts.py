"""Alerts about listings: homes that got cheaper, and homes that dropped out of the scrape."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def price_drop_alerts(prices: DataFrame, inquiries: DataFrame) -> DataFrame:
    """One row for each price cut and each visitor who had asked about the home before it.

    ``prices`` is a clean history: ``listing_id``, ``changed_at``, ``price``, one
    row for each listing and time.  ``inquiries`` needs ``listing_id``,
    ``visitor_id`` and ``ts``; repeats don't matter.
    """
    before = F.lag("price").over(Window.partitionBy("listing_id").orderBy("changed_at"))
    cuts = prices.select("listing_id", "changed_at", before.alias("price_before"), F.col("price").alias("price_after")).where("price_after < price_before")
    asked = inquiries.select("listing_id", "visitor_id", "ts").join(cuts, "listing_id").where("ts < changed_at")
    return asked.groupBy("visitor_id", "listing_id", "changed_at").agg(
        F.any_value("price_before").alias("price_before"), F.any_value("price_after").alias("price_after"), F.max("ts").alias("last_inquiry_at"))


def silences(pages: DataFrame, deals: DataFrame, withdrawals: DataFrame, days: int = 14) -> DataFrame:
    """Times at which a listing that should be on offer went without a page for ``days``.

    ``pages``, ``deals`` and ``withdrawals`` need ``listing_id`` and a time ``at``.
    ``alert_at`` is the end of the ``days``; the last silence of each listing may
    lie in the future and is no alert before pages of that time are known.
    Listings sold by then or withdrawn meanwhile raise none.
    """
    seen = pages.select("listing_id", "at").distinct()
    back = F.lead("at").over(Window.partitionBy("listing_id").orderBy("at"))
    quiet = seen.select("listing_id", F.col("at").alias("silent_from"), (F.col("at") + F.make_dt_interval(F.lit(days))).alias("alert_at"), back.alias("back_at"))
    quiet = quiet.where("back_at is null or back_at > alert_at")
    sold = deals.groupBy("listing_id").agg(F.min("at").alias("sold_at"))
    quiet = quiet.join(sold, "listing_id", "left").where("sold_at is null or sold_at > alert_at").drop("sold_at")
    gone = withdrawals.select(F.col("listing_id").alias("_gone"), F.col("at").alias("gone_at"))
    return quiet.join(gone, (F.col("listing_id") == F.col("_gone")) & F.col("gone_at").between(F.col("silent_from"), F.col("alert_at")), "left_anti")
