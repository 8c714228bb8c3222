"""Listing pages: parsing, current state, supply and page-level reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearth.functions import json as J
from hearth.functions.parse import decimal_text, positive_ratio, year_text
from hearth.operators.clean import fill_with_group_median
from hearth.operators.describe import APPROX_ACCURACY
from hearth.operators.quantiles import add_medians
from hearth.operators.profile import profile_columns, profile_columns_approx, value_counts
from hearth.operators.topn import top_n
from hearth.operators.words import word_counts
from hearth.plans.common import (
    area_sqm,
    built_year,
    distinct_fetches,
    latest_page,
    month_of,
    price_wan,
    with_district_attrs,
)
from hearth.plans.prices import clean_price_history
from hearth.schemas import LISTING_PAGES
from hearth.session import work_dir
from hearth.sources import load
from hearth.sources.tables import read_parquet_checked, table_path

INGEST_COLUMNS = [
    "fetch_id", "listing_id", "fetched_at", "district_id", "city", "agent_id",
    "price_wan", "area_sqm", "built_year", "layout", "followers", "valid",
]
CLEAN_SCHEMA = """fetch_id bigint, listing_id bigint, fetched_at timestamp_ntz, district_id int, agent_id bigint,
    price_wan double, area_sqm double, layout string, followers int, valid boolean, built_year int, city string"""


# ---------------------------------------------------------------- parsing

def parse_pages(pages: DataFrame, districts: DataFrame) -> DataFrame:
    """Distinct fetches with typed price, area and year, city and a validity flag.

    A fetch is valid when both price and area parse and are positive.
    """
    parsed = distinct_fetches(pages).select(
        "*",
        price_wan().alias("price_wan"),
        area_sqm().alias("area_sqm"),
        built_year().alias("built_year_int"),
    )
    parsed = with_district_attrs(parsed, districts, ["city"])
    valid = (F.col("price_wan") > 0) & (F.col("area_sqm") > 0)
    return parsed.withColumn("valid", F.coalesce(valid, F.lit(False)))


def ingest_listing_pages(spark: SparkSession, pages_path: str, districts: DataFrame, out_dir: str):
    """Load raw pages under the declared schema, validate and write three tables.

    Valid fetches go to ``<out_dir>/listing_pages_clean`` partitioned by city;
    invalid ones, with their raw text, to ``<out_dir>/listing_pages_quarantine``;
    the numbers of rows read, duplicate, valid and quarantined to
    ``<out_dir>/ingest_counts``.  Returns the fetches, read back from the written
    tables, and the counts as a dict.
    """
    raw = read_parquet_checked(spark, pages_path, LISTING_PAGES)
    # Copies of a fetch are equal, so all or none of them are valid: each
    # table de-duplicates its own rows and columns only.
    valid = F.coalesce((price_wan() > 0) & (area_sqm() > 0), F.lit(False))
    clean = parse_pages(raw.where(valid), districts).select(
        *[c for c in INGEST_COLUMNS if c != "built_year"], F.col("built_year_int").alias("built_year")
    )
    (clean.hint("rebalance", "city").write.mode("errorifexists")
        .partitionBy("city").parquet(f"{out_dir}/listing_pages_clean"))
    quarantine = parse_pages(raw.where(~valid), districts).select(
        *raw.columns, "price_wan", "area_sqm", F.col("built_year_int").alias("built_year_parsed"), "city"
    )
    quarantine.write.mode("errorifexists").parquet(f"{out_dir}/listing_pages_quarantine")
    written = read_ingested(spark, out_dir)
    n_read = raw.count()
    n_valid, n_bad = written.agg(F.count_if("valid"), F.count_if(~F.col("valid"))).first()
    counts = {"read": n_read, "duplicate": n_read - n_valid - n_bad, "valid": n_valid, "quarantined": n_bad}
    spark.createDataFrame([tuple(counts.values())], ", ".join(f"{c} bigint" for c in counts)) \
        .coalesce(1).write.parquet(f"{out_dir}/ingest_counts")
    return written, counts


def read_ingested(spark: SparkSession, out_dir: str) -> DataFrame:
    """The clean and quarantined fetches written by :func:`ingest_listing_pages`."""
    clean = spark.read.schema(CLEAN_SCHEMA).parquet(f"{out_dir}/listing_pages_clean").select(*INGEST_COLUMNS)
    bad = spark.read.parquet(f"{out_dir}/listing_pages_quarantine").select(
        *[c if c != "built_year" else F.col("built_year_parsed").alias("built_year") for c in INGEST_COLUMNS[:-1]],
        F.lit(False).alias("valid"),
    )
    return clean.unionByName(bad)


def ingest_listing_pages_job(spark: SparkSession, root: str) -> DataFrame:
    out_dir = work_dir(spark, "ingest_listing_pages")
    result, _ = ingest_listing_pages(
        spark, table_path(root, "listing_pages"), load(spark, root, "districts"), out_dir
    )
    return result


def coerce_listing_fields(pages: DataFrame) -> DataFrame:
    """Typed price, area and build year per fetch, with flags for text that did not parse."""
    fetches = distinct_fetches(pages.select("fetch_id", "total_price", "area", "built_year"))
    out = fetches.select(
        "fetch_id",
        "total_price", "area", F.col("built_year").alias("year_text"),
        decimal_text("total_price").alias("price_wan"),
        decimal_text("area").alias("area_sqm"),
        year_text("built_year").alias("built_year"),
    )
    return out.select(
        "fetch_id", "price_wan", "area_sqm", "built_year",
        (F.col("total_price").isNotNull() & F.col("price_wan").isNull()).alias("price_bad"),
        (F.col("area").isNotNull() & F.col("area_sqm").isNull()).alias("area_bad"),
        (F.col("year_text").isNotNull() & F.col("built_year").isNull()).alias("year_bad"),
    )


def extract_listing_tags(pages: DataFrame) -> DataFrame:
    """Typed columns from the JSON tags of each fetch; malformed JSON gives nulls."""
    fetches = distinct_fetches(pages.select("fetch_id", "tags"))
    v = J.parsed("tags")
    return fetches.select(
        "fetch_id",
        J.field(v, "subway", "boolean").alias("subway"),
        J.field(v, "tax_free", "string").alias("tax_free"),
        J.field(v, "keys", "int").alias("keys"),
        J.field(v, "vr", "boolean").alias("vr"),
        J.is_object(v).alias("tags_ok"),
    )


# ---------------------------------------------------------------- state

def latest_listing_state(pages: DataFrame, districts: DataFrame) -> DataFrame:
    """Per listing, the values shown on its most recent fetch plus its fetch history span."""
    latest = latest_page(
        distinct_fetches(pages),
        ["district_id", "agent_id", "total_price", "area", "built_year", "layout"],
        extra=[
            F.min("fetched_at").alias("first_seen"),
            F.max("fetched_at").alias("last_seen"),
            F.count("*").alias("n_fetches"),
        ],
    )
    state = latest.select(
        "listing_id", "district_id", "agent_id",
        price_wan().alias("price_wan"), area_sqm().alias("area_sqm"), built_year().alias("built_year"),
        "layout", "first_seen", "last_seen", "n_fetches",
    )
    state = with_district_attrs(state, districts, ["city"])
    return state.select(
        "listing_id", "district_id", "city", "agent_id", "price_wan", "area_sqm", "built_year",
        "layout", "first_seen", "last_seen", "n_fetches",
    )


def layout_value_counts(pages: DataFrame) -> DataFrame:
    """How common each layout is among current listings (latest page per listing)."""
    return value_counts(latest_page(pages, ["layout"]), "layout")


def top_listings_by_followers(pages: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` listings whose pages showed the most followers."""
    per_listing = latest_page(
        pages, ["district_id"], extra=[F.max("followers").alias("max_followers")]
    ).where(F.col("max_followers").isNotNull())
    top = top_n(per_listing, n, [F.col("max_followers").desc(), F.col("listing_id").asc()])
    return top.select(F.col("rank").cast("int"), "listing_id", "max_followers", "district_id")


def fill_missing_area_by_district_median(pages: DataFrame) -> DataFrame:
    """Current listings' floor area, missing values filled with the district median."""
    latest = latest_page(pages, ["district_id", "area"])
    area = area_sqm()
    current = latest.select("listing_id", "district_id", F.when(area > 0, area).alias("area_sqm"))
    filled = fill_with_group_median(current, "area_sqm", ["district_id"], "area_filled", "filled")
    return filled.select("listing_id", "district_id", "area_sqm", "area_filled", "filled")


def listings_never_sold(pages: DataFrame, deals: DataFrame) -> DataFrame:
    """Scraped listings that never appear in a deal."""
    latest = latest_page(pages, ["district_id"], extra=[F.max("fetched_at").alias("last_seen")])
    return latest.join(deals.select("listing_id"), "listing_id", "left_anti").select(
        "listing_id", "district_id", "last_seen"
    )


def listings_seen_both_years(pages: DataFrame, first: int = 2023, second: int = 2024) -> DataFrame:
    """Listings seen in both years (the intersection) or only one (the differences)."""
    year = F.year("fetched_at")
    # A range on the raw column, so the scan can skip row groups outside the two years.
    in_years = (F.col("fetched_at") >= F.lit(f"{min(first, second)}-01-01").cast("timestamp_ntz")) & (
        F.col("fetched_at") < F.lit(f"{max(first, second) + 1}-01-01").cast("timestamp_ntz"))
    seen = (
        pages.where(in_years & year.isin(first, second))
        .groupBy("listing_id")
        .agg(F.bool_or(year == first).alias("a"), F.bool_or(year == second).alias("b"))
    )
    label = F.when(F.col("a") & F.col("b"), "both").when(F.col("a"), str(first)).otherwise(str(second))
    return seen.select("listing_id", label.alias("years"))


def unit_ask(price: str = "total_price", area: str = "area"):
    """Asking price per square metre from the page text, for a positive area."""
    return positive_ratio(decimal_text(price), decimal_text(area))


def district_listing_supply(pages: DataFrame) -> DataFrame:
    """Monthly listings on the market, new listings and median asking unit price per district."""
    latest_per_month = (
        pages.withColumn("month", month_of("fetched_at"))
        .groupBy("listing_id", "month")
        .agg(F.max_by(F.struct("district_id", "total_price", "area"), F.struct("fetched_at", "fetch_id")).alias("p"))
    )
    firsts = pages.groupBy("listing_id").agg(month_of_min("fetched_at").alias("first_month"))
    monthly = latest_per_month.join(firsts, "listing_id").select(
        "listing_id", "month", F.col("p.district_id").alias("district_id"),
        unit_ask("p.total_price", "p.area").alias("unit_ask"),
        (F.col("first_month") == F.col("month")).alias("is_new"),
    )
    keys = ["district_id", "month"]
    counts = monthly.groupBy(*keys).agg(
        F.count("*").alias("n_active"), F.count(F.when(F.col("is_new"), 1)).alias("n_new")
    )
    return add_medians(counts, monthly, keys, {"median_unit_ask": F.col("unit_ask")})


def month_of_min(c: str):
    return F.trunc(F.to_date(F.min(c)), "month")


def approx_median_unit_ask_by_district(pages: DataFrame) -> DataFrame:
    """Approximate median asking unit price per district and month over all fetches.

    The quantile sketch keeps memory per group bounded however many pages a
    district has; its rank error is at most n / 10,000.
    """
    fetches = distinct_fetches(pages.select("fetch_id", "district_id", "fetched_at", "total_price", "area"))
    asks = fetches.select(
        "district_id", month_of("fetched_at").alias("month"), unit_ask().alias("unit_ask")
    ).where(F.col("unit_ask").isNotNull())
    return asks.groupBy("district_id", "month").agg(
        F.count("*").alias("n"),
        F.percentile_approx("unit_ask", 0.5, APPROX_ACCURACY).alias("median_approx"),
    )


def late_arrival_report(pages: DataFrame) -> DataFrame:
    """Per ingestion day: rows, distinct fetches, retries, late fetches and the worst lag."""
    lag_us = F.timestamp_diff("MICROSECOND", F.col("fetched_at"), F.col("ingested_at"))
    per_fetch = pages.groupBy("fetch_id").agg(
        F.count("*").alias("copies"),
        F.first(F.to_date("ingested_at")).alias("ingest_day"),
        F.first(lag_us).alias("lag_us"),
    )
    day = per_fetch.groupBy("ingest_day").agg(
        F.sum("copies").cast("bigint").alias("n_rows"),
        F.count("*").alias("n_fetches"),
        F.count(F.when(F.col("lag_us") > 24 * 3600 * 1_000_000, 1)).alias("n_late"),
        (F.max("lag_us") / F.lit(3600 * 1_000_000.0)).alias("max_lag_hours"),
    )
    return day.select(
        "ingest_day", "n_rows", "n_fetches",
        (F.col("n_rows") - F.col("n_fetches")).alias("n_repeats"), "n_late", "max_lag_hours",
    )


def description_word_counts_by_city(pages: DataFrame, districts: DataFrame) -> DataFrame:
    """Word frequencies in current listing descriptions, per city."""
    latest = latest_page(pages, ["district_id", "description"])
    located = with_district_attrs(latest, districts, ["city"])
    counts = word_counts(located, "description", by=["city"], unit="listing_id", unit_count="n_listings")
    return counts.select("city", "word", "n", "n_listings")


# ---------------------------------------------------------------- profiles

def profile_listing_pages(pages: DataFrame) -> DataFrame:
    return profile_columns(pages)


def profile_listing_pages_approx(pages: DataFrame) -> DataFrame:
    return profile_columns_approx(pages)


# ---------------------------------------------------------------- life cycle

def listing_funnel(pages: DataFrame, price_changes: DataFrame, inquiries: DataFrame, deals: DataFrame) -> DataFrame:
    """Life of each scraped listing: fetches, price events and cuts, inquiries, visitors and sale.

    Every input is reduced to one row per listing by aggregation before the
    per-listing joins, so the joins move one row per listing and side.
    """
    seen = distinct_fetches(pages.select("fetch_id", "listing_id", "fetched_at")).groupBy("listing_id").agg(
        F.count("*").alias("n_fetches"), F.min("fetched_at").alias("first_seen"), F.max("fetched_at").alias("last_seen")
    )
    events = clean_price_history(price_changes).groupBy("listing_id").agg(
        F.count("*").alias("n_price_events"),
        F.count(F.when(F.col("price") < F.col("prev_price"), 1)).alias("n_cuts"),
    )
    asked = inquiries.select("inquiry_id", "listing_id", "visitor_id").dropDuplicates(["inquiry_id"])
    n_asked = asked.groupBy("listing_id").agg(
        F.count("*").alias("n_inquiries"), F.count_distinct("visitor_id").alias("n_visitors")
    )
    sold = deals.groupBy("listing_id").agg(F.min("signed_at").alias("first_deal_at"))
    out = (seen.join(events, "listing_id", "left")
           .join(n_asked, "listing_id", "left").join(sold, "listing_id", "left"))
    zero = F.lit(0).cast("bigint")
    return out.select(
        "listing_id", "n_fetches", "first_seen", "last_seen",
        F.coalesce("n_price_events", zero).alias("n_price_events"),
        F.coalesce("n_cuts", zero).alias("n_cuts"),
        F.coalesce("n_inquiries", zero).alias("n_inquiries"),
        F.coalesce("n_visitors", zero).alias("n_visitors"),
        F.col("first_deal_at").isNotNull().alias("sold"),
        "first_deal_at",
    )
