"""Asking-price history: cleaning, steps, segments and as-of lookups."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hearth.functions import json as J
from hearth.functions.text import trim_lower
from hearth.operators.joins import interval_lookup
from hearth.operators.latest import latest_per_key
from hearth.operators.quantiles import add_medians
from hearth.plans.common import listing_district, month_of
from hearth.session import work_dir
from hearth.sources import load

# Among rows for one (listing_id, changed_at) the latest recorded wins; ties
# go to the greater price, then source, so the choice never depends on order.
WINNER_ORDER = ["recorded_at", "new_price", "source"]
HISTORY_COLUMNS = ["listing_id", "changed_at", "price", "prev_price", "seq", "source", "recorded_at"]


def price_events(price_changes: DataFrame) -> DataFrame:
    """One trustworthy event per (listing_id, changed_at).

    Repeats collapse and later-recorded corrections win.  The rows are
    hash-partitioned by listing once: that partitioning satisfies both this
    aggregation and the per-listing windows that follow, so the history
    costs one shuffle instead of two.
    """
    events = latest_per_key(
        price_changes.repartition("listing_id"), ["listing_id", "changed_at"], WINNER_ORDER,
        ["new_price", "source", "recorded_at"],
    )
    return events.select(
        "listing_id", "changed_at", F.col("new_price").alias("price"),
        trim_lower("source").alias("source"), "recorded_at",
    )


def _by_listing():
    return Window.partitionBy("listing_id").orderBy("changed_at")


def clean_price_history(price_changes: DataFrame) -> DataFrame:
    """The cleaned history with sequence numbers and the previous price of each event."""
    w = _by_listing()
    return price_events(price_changes).select(
        "listing_id", "changed_at", "price",
        F.lag("price").over(w).alias("prev_price"),
        F.row_number().over(w).alias("seq"),
        "source", "recorded_at",
    )


def write_price_history(history: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write the cleaned history, clustered by listing for later per-listing reads."""
    history.repartition("listing_id").sortWithinPartitions("listing_id", "changed_at") \
        .write.mode(mode).parquet(path)


def clean_price_history_job(spark: SparkSession, root: str) -> DataFrame:
    path = f"{work_dir(spark, 'clean_price_history')}/price_history"
    write_price_history(clean_price_history(load(spark, root, "price_changes")), path)
    return spark.read.parquet(path).select(*HISTORY_COLUMNS)


def listing_price_steps(price_changes: DataFrame) -> DataFrame:
    """Each listing's prices in order with changes, running cut counts and a 3-event mean."""
    w = _by_listing()
    prev = F.lag("price").over(w)
    steps = price_events(price_changes).select(
        "listing_id", "changed_at", "price", (F.col("price") - prev).alias("change"), prev.alias("_prev")
    )
    return steps.select(
        "listing_id", "changed_at", "price", "change",
        F.when(F.col("_prev") != 0, F.col("change") / F.col("_prev")).alias("change_pct"),
        F.sum(F.when(F.col("change") < 0, 1).otherwise(0)).over(
            w.rowsBetween(Window.unboundedPreceding, Window.currentRow)).cast("int").alias("cuts_so_far"),
        F.avg("price").over(w.rowsBetween(-2, Window.currentRow)).alias("avg3"),
    )


def price_segments(price_changes: DataFrame) -> DataFrame:
    """Each event's price in force over [seg_start, seg_end); the last one is open-ended."""
    return price_events(price_changes).select(
        "listing_id",
        F.col("changed_at").alias("seg_start"),
        F.lead("changed_at").over(_by_listing()).alias("seg_end"),
        "price",
    )


def deal_asof_asking_price(deals: DataFrame, price_changes: DataFrame) -> DataFrame:
    """For each deal, the asking price in force when the contract was signed."""
    probes = deals.select("deal_id", "listing_id", "signed_at", "deal_price")
    found = interval_lookup(probes, price_segments(price_changes), "listing_id", "signed_at",
                            "seg_start", "seg_end", how="left")
    return found.select(
        "deal_id", "listing_id", "signed_at",
        F.col("seg_start").alias("asking_at"),
        F.col("price").alias("asking_price"),
        F.when(F.col("price") != 0, F.col("deal_price") / F.col("price") - 1).alias("gap"),
    )


def _last_day(inquiries: DataFrame) -> Column:
    """The day of the latest inquiry, from that column alone."""
    return inquiries.select(F.max(F.to_date("ts"))).scalar()


def inquiries_by_price_segment(inquiries: DataFrame, price_changes: DataFrame) -> DataFrame:
    """Inquiries and visitors a listing drew while each asking price was in force."""
    segments = price_segments(price_changes)
    probes = inquiries.select("inquiry_id", "listing_id", "visitor_id", "ts").dropDuplicates(["inquiry_id"])
    hits = interval_lookup(probes, segments.select("listing_id", "seg_start", "seg_end"),
                           "listing_id", "ts", "seg_start", "seg_end", how="inner", last=_last_day(inquiries))
    keys = ["listing_id", "seg_start"]
    counts = hits.groupBy(*keys).agg(
        F.count("*").alias("n_inquiries"), F.count_distinct("visitor_id").alias("n_visitors")
    )
    out = segments.join(counts, keys, "left")
    return out.select(
        "listing_id", "seg_start", "seg_end", "price",
        F.coalesce("n_inquiries", F.lit(0)).cast("bigint").alias("n_inquiries"),
        F.coalesce("n_visitors", F.lit(0)).cast("bigint").alias("n_visitors"),
    )


def price_cut_stats_by_district(price_changes: DataFrame, pages: DataFrame) -> DataFrame:
    """Per district and month: price changes, cuts, raises and the median cut."""
    history = clean_price_history(price_changes).where(F.col("prev_price").isNotNull())
    changes = history.select(
        "listing_id", month_of("changed_at").alias("month"),
        F.try_divide(F.col("price"), F.col("prev_price")).alias("_ratio"),
    ).withColumn("change", F.col("_ratio") - 1)
    located = changes.join(listing_district(pages), "listing_id", "inner")
    keys = ["district_id", "month"]
    counts = located.groupBy(*keys).agg(
        F.count("*").alias("n_changes"),
        F.count(F.when(F.col("change") < 0, 1)).alias("n_cuts"),
        F.count(F.when(F.col("change") > 0, 1)).alias("n_raises"),
    )
    return add_medians(counts, located, keys, {"median_cut": F.when(F.col("change") < 0, F.col("change"))})


def budget_vs_asking_at_inquiry(inquiries: DataFrame, price_changes: DataFrame, pages: DataFrame) -> DataFrame:
    """Per district, the share of inquiries whose stated budget covers the asking price then."""
    probes = inquiries.dropDuplicates(["inquiry_id"]).select(
        "inquiry_id", "listing_id", "ts", J.field(J.parsed("props"), "budget_wan", "int").alias("budget_wan")
    )
    asked = interval_lookup(probes, price_segments(price_changes), "listing_id", "ts",
                            "seg_start", "seg_end", how="left", last=_last_day(inquiries))
    compared = F.col("budget_wan").isNotNull() & F.col("price").isNotNull()
    # Counted per listing first: the district join then moves one row per listing.
    per_listing = asked.groupBy("listing_id").agg(
        F.count("*").alias("n_inquiries"),
        F.count_if(compared).alias("n_compared"),
        F.count_if(compared & (F.col("budget_wan") >= F.col("price"))).alias("n_within"),
    )
    out = per_listing.join(listing_district(pages), "listing_id", "inner").groupBy("district_id").agg(
        *[F.sum(c).alias(c) for c in ("n_inquiries", "n_compared", "n_within")]
    )
    return out.withColumn(
        "share_within", F.when(F.col("n_compared") > 0, F.col("n_within") / F.col("n_compared"))
    )
