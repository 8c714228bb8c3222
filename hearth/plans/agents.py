"""Agents: label normalisation, scorecards and activity sets."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hearth.functions.money import cents_sum
from hearth.functions.text import label_key, trim_lower
from hearth.operators.quantiles import add_medians
from hearth.plans.common import latest_page


def normalize_agent_attributes(agents: DataFrame) -> DataFrame:
    """Agency and status keys that compare equal across case and white-space variants."""
    return agents.select(
        "agent_id", "agent_name",
        label_key("agency").alias("agency_key"),
        label_key("status").alias("status_key"),
        "district_id", "joined_at",
        F.col("phone").isNotNull().alias("phone_present"),
    )


def agent_scorecard(agents: DataFrame, deals: DataFrame, inquiries: DataFrame, pages: DataFrame) -> DataFrame:
    """Per agent: deals, value, median days on market, inquiries on their listings, rank in agency."""
    by_agent = deals.where(F.col("agent_id").isNotNull())
    closed = by_agent.groupBy("agent_id").agg(
        F.count("*").alias("n_deals"), cents_sum("deal_price").alias("volume_wan")
    )
    closed = add_medians(closed, by_agent, ["agent_id"], {"median_dom": F.col("days_on_market")})
    per_listing = inquiries.select("inquiry_id", "listing_id").dropDuplicates(["inquiry_id"]) \
        .groupBy("listing_id").agg(F.count("*").alias("_n"))
    listed = latest_page(pages, ["agent_id"]).where(F.col("agent_id").isNotNull())
    asked = per_listing.join(listed, "listing_id", "inner").groupBy("agent_id").agg(
        F.sum("_n").cast("bigint").alias("n_inquiries")
    )
    card = agents.select("agent_id", label_key("agency").alias("agency_key")) \
        .join(closed, "agent_id", "left").join(asked, "agent_id", "left")
    volume = F.coalesce("volume_wan", F.lit(0.0))
    card = card.select(
        "agent_id", "agency_key",
        F.coalesce("n_deals", F.lit(0)).cast("bigint").alias("n_deals"),
        volume.alias("volume_wan"),
        "median_dom",
        F.coalesce("n_inquiries", F.lit(0)).cast("bigint").alias("n_inquiries"),
    )
    w = Window.partitionBy("agency_key").orderBy(F.col("volume_wan").desc())
    return card.withColumn("rank_in_agency", F.dense_rank().over(w).cast("int"))


def agents_without_deals(agents: DataFrame, deals: DataFrame) -> DataFrame:
    """Agents who never closed a deal; deals without an agent remove no one."""
    closers = deals.where(F.col("agent_id").isNotNull()).select("agent_id")
    return agents.join(closers, "agent_id", "left_anti").select(
        "agent_id", "agent_name", trim_lower("status").alias("status_key")
    )


def agents_active_2023_not_2024(deals: DataFrame, agents: DataFrame, first: int = 2023, second: int = 2024) -> DataFrame:
    """Agents with deals in ``first`` minus those with deals in ``second``.

    The set difference is computed as one aggregation per agent (deals in
    each year) instead of two distinct sets and an anti join.
    """
    year = F.year("signed_at")
    # A range on the raw column, so the scan can skip row groups outside the two years.
    in_years = (F.col("signed_at") >= F.lit(f"{min(first, second)}-01-01").cast("timestamp_ntz")) & (
        F.col("signed_at") < F.lit(f"{max(first, second) + 1}-01-01").cast("timestamp_ntz"))
    per_agent = deals.where(F.col("agent_id").isNotNull() & in_years & year.isin(first, second)).groupBy("agent_id").agg(
        F.count(F.when(year == first, 1)).alias("n_deals_2023"),
        F.count(F.when(year == second, 1)).alias("_later"),
    ).where((F.col("n_deals_2023") > 0) & (F.col("_later") == 0))
    known = agents.select("agent_id", F.lit(True).alias("in_agents")).dropDuplicates(["agent_id"])
    return per_agent.join(known, "agent_id", "left").select(
        "agent_id", "n_deals_2023", F.coalesce("in_agents", F.lit(False)).alias("in_agents")
    )
