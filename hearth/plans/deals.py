"""Deal reports: monthly market reports, subtotals, price statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearth.functions.money import cents_sum
from hearth.functions.parse import year_text
from hearth.functions.text import label_key, trim_lower
from hearth.operators.clean import flag_outliers, standardize
from hearth.operators.describe import describe
from hearth.operators.histogram import histogram
from hearth.operators.joins import share_of_total
from hearth.operators.joins import join_null_safe
from hearth.operators.quantiles import add_medians, exact_quantiles
from hearth.operators.reshape import melt, pivot_counts, summary_cube
from hearth.operators.series import fill_calendar
from hearth.operators.stats import correlation, linear_fit, pair_correlations
from hearth.operators.topn import top_n
from hearth.plans.common import (
    latest_page,
    listing_district,
    locate_deals,
    month_of,
    unit_price,
    with_district_attrs,
)
from hearth.schemas import INDEX_MONTH_COLUMNS
from hearth.session import work_dir
from hearth.sources import load

REPORT_COLUMNS = [
    "district_id", "city", "district_name", "month", "n_deals", "volume_wan",
    "median_unit_price", "median_dom",
]
REPORT_SCHEMA = """district_id int, city string, district_name string, n_deals bigint, volume_wan double,
    median_unit_price double, median_dom double, month date"""


def deals_in_cities(deals: DataFrame, pages: DataFrame, districts: DataFrame, cols=("city",)) -> DataFrame:
    """Deals placed in the district (and its attributes) of their listing's latest page."""
    return with_district_attrs(locate_deals(deals, pages), districts, list(cols))


# ---------------------------------------------------------------- reports

def district_month_report(deals: DataFrame, pages: DataFrame, districts: DataFrame) -> DataFrame:
    """Monthly deals, value, median unit price and median days on market per district."""
    located = locate_deals(deals, pages).withColumn("month", month_of("signed_at"))
    keys = ["district_id", "month"]
    report = located.groupBy(*keys).agg(
        F.count("*").alias("n_deals"), cents_sum("deal_price").alias("volume_wan")
    )
    report = add_medians(report, located, keys, {
        "median_unit_price": unit_price(), "median_dom": F.col("days_on_market"),
    })
    return with_district_attrs(report, districts, ["city", "district_name"]).select(*REPORT_COLUMNS)


def write_partitioned_by_month(report: DataFrame, path: str, mode: str = "errorifexists") -> None:
    report.hint("rebalance", "month").write.mode(mode).partitionBy("month").parquet(path)


def read_month_report(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(REPORT_SCHEMA).parquet(path).select(*REPORT_COLUMNS)


def district_month_report_job(spark: SparkSession, root: str) -> DataFrame:
    path = f"{work_dir(spark, 'district_month_report')}/district_month_report"
    report = district_month_report(
        load(spark, root, "deals"), load(spark, root, "listing_pages"), load(spark, root, "districts")
    )
    write_partitioned_by_month(report, path)
    return read_month_report(spark, path)


def city_year_summary(deals: DataFrame, pages: DataFrame, districts: DataFrame) -> DataFrame:
    """Deals, listings, agents and value per city and year, with city subtotals and a grand total."""
    located = deals_in_cities(deals, pages, districts).withColumn("deal_year", F.year("signed_at"))
    out = summary_cube(
        located, ["city", "deal_year"],
        [
            F.count("*").alias("n_deals"),
            F.count_distinct("listing_id").alias("n_listings"),
            F.count_distinct("agent_id").alias("n_agents"),
            cents_sum("deal_price").alias("volume_wan"),
        ],
        kind="rollup", level="_gid",
    )
    # grouping id 0 -> (city, year); 1 -> city subtotal; 3 -> grand total.
    level = F.when(F.col("_gid") == 0, 0).when(F.col("_gid") == 1, 1).otherwise(2)
    return out.select(
        "city", F.col("deal_year").cast("int"), level.alias("level"),
        "n_deals", "n_listings", "n_agents", "volume_wan",
    )


def deal_discount_by_district(deals: DataFrame, pages: DataFrame) -> DataFrame:
    """How far below the last asking price homes sell, per district."""
    located = locate_deals(deals, pages)
    priced = F.col("list_price") > 0
    discount = F.when(priced, 1 - F.col("deal_price") / F.col("list_price"))
    out = located.groupBy("district_id").agg(
        F.count("*").alias("n_deals"),
        F.count(discount).alias("n_priced"),
        F.avg(discount).alias("mean_discount"),
        F.count(F.when(priced & (F.col("deal_price") > F.col("list_price")), 1)).alias("_above"),
    )
    out = add_medians(out, located, ["district_id"], {"median_discount": discount})
    return out.select(
        "district_id", "n_deals", "n_priced", "mean_discount", "median_discount",
        F.when(F.col("n_priced") > 0, F.col("_above") / F.col("n_priced")).alias("share_above_list"),
    )


def _price_measures(deals: DataFrame, pages: DataFrame, districts: DataFrame) -> DataFrame:
    return deals_in_cities(deals, pages, districts).select(
        "city", "deal_price", "area_sqm", unit_price().alias("unit_price")
    )


def describe_deal_prices_by_city(deals: DataFrame, pages: DataFrame, districts: DataFrame, approx: bool = False) -> DataFrame:
    """Count, mean, spread, extremes and quartiles of deal price, area and unit price per city."""
    return describe(_price_measures(deals, pages, districts), ["deal_price", "area_sqm", "unit_price"],
                    by=["city"], approx=approx)


def describe_deal_prices_approx(deals: DataFrame, pages: DataFrame, districts: DataFrame) -> DataFrame:
    return describe_deal_prices_by_city(deals, pages, districts, approx=True)


def payment_value_counts(deals: DataFrame) -> DataFrame:
    """Deals per normalized payment label with share and value."""
    counts = deals.groupBy(trim_lower("payment").alias("payment_key")).agg(
        F.count("*").alias("n"), cents_sum("deal_price").alias("volume_wan")
    )
    return counts.select("payment_key", "n", share_of_total("n", counts).alias("share"), "volume_wan")


def top_agents_per_district(deals: DataFrame, pages: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` agents closing the most deals in each district."""
    located = locate_deals(deals.where(F.col("agent_id").isNotNull()), pages)
    per_agent = located.groupBy("district_id", "agent_id").agg(
        F.count("*").alias("n_deals"), cents_sum("deal_price").alias("volume_wan")
    )
    ranked = top_n(per_agent, n, [F.col("n_deals").desc(), F.col("volume_wan").desc(), F.col("agent_id").asc()],
                   by=["district_id"])
    return ranked.select("district_id", F.col("rank").cast("int"), "agent_id", "n_deals", "volume_wan")


def unit_price_histogram(deals: DataFrame, lo: float = 0.0, hi: float = 16.0, bins: int = 32) -> DataFrame:
    """Deal unit prices in equal-width bins, every bin present."""
    return histogram(deals.select(unit_price().alias("unit_price")), "unit_price", lo, hi, bins)


def flag_unit_price_outliers(deals: DataFrame, pages: DataFrame, approx: bool = False) -> DataFrame:
    """Deals whose unit price lies outside the district's 1.5 IQR fences."""
    located = locate_deals(deals, pages).select("deal_id", "district_id", unit_price().alias("unit_price"))
    flagged = flag_outliers(located.where(F.col("unit_price").isNotNull()), "unit_price", ["district_id"],
                            k=1.5, approx=approx)
    return flagged.select("deal_id", "district_id", "unit_price", "q1", "q3", "outlier")


def flag_unit_price_outliers_approx(deals: DataFrame, pages: DataFrame) -> DataFrame:
    return flag_unit_price_outliers(deals, pages, approx=True)


def standardize_unit_price_by_city(deals: DataFrame, pages: DataFrame, districts: DataFrame) -> DataFrame:
    """Z-score and min-max scaled unit price of each deal within its city."""
    priced = deals_in_cities(deals, pages, districts).select(
        "deal_id", "city", unit_price().alias("unit_price")
    ).where(F.col("unit_price").isNotNull())
    return standardize(priced, "unit_price", ["city"]).select("deal_id", "city", "unit_price", "z", "minmax")


def deals_with_listing_context(deals: DataFrame, pages: DataFrame, districts: DataFrame, agents: DataFrame) -> DataFrame:
    """Each deal with its listing's current layout and year, its district and its agent's agency."""
    latest = latest_page(pages, ["district_id", "layout", "built_year"])
    joined = deals.join(latest, "listing_id", "inner")
    joined = with_district_attrs(joined, districts, ["city", "zone"])
    agencies = agents.select("agent_id", label_key("agency").alias("agency"))
    joined = joined.join(agencies, "agent_id", "left")
    return joined.select(
        "deal_id", "listing_id", "signed_at", "deal_price", "district_id", "city", "zone", "layout",
        year_text("built_year").alias("built_year"), "agency",
    )


# Normalized payment labels and their pivot column names.
PAYMENT_COLUMNS = {
    "mortgage": "mortgage",
    "cash": "cash",
    "provident fund": "provident_fund",
    "combined": "combined",
}


def deals_pivot_city_payment(deals: DataFrame, pages: DataFrame, districts: DataFrame) -> DataFrame:
    """Deal counts per city (rows) and payment method (columns)."""
    located = deals_in_cities(deals, pages, districts).withColumn("payment_key", trim_lower("payment"))
    return pivot_counts(located, ["city"], "payment_key", PAYMENT_COLUMNS, other="other", total="total")


def deal_count_cube(deals: DataFrame, pages: DataFrame, districts: DataFrame) -> DataFrame:
    """Deal counts and value over every combination of zone, payment and year."""
    located = deals_in_cities(deals, pages, districts, cols=("zone",)).select(
        "zone", trim_lower("payment").alias("payment_key"), F.year("signed_at").alias("deal_year"), "deal_price"
    )
    out = summary_cube(
        located, ["zone", "payment_key", "deal_year"],
        [F.count("*").alias("n_deals"), cents_sum("deal_price").alias("volume_wan")],
        kind="cube", level="grouping_level",
    )
    return out.select("zone", "payment_key", F.col("deal_year").cast("int"), "grouping_level", "n_deals", "volume_wan")


def feature_correlations_by_city(deals: DataFrame, pages: DataFrame, districts: DataFrame) -> DataFrame:
    """Pearson r between price, area, unit price and days on market, per city."""
    measures = deals_in_cities(deals, pages, districts).select(
        "city", "deal_price", "area_sqm", unit_price().alias("unit_price"),
        F.col("days_on_market").cast("double").alias("days_on_market"),
    )
    return pair_correlations(measures, ["deal_price", "area_sqm", "unit_price", "days_on_market"], by=["city"])


def price_area_fit_by_district(deals: DataFrame, pages: DataFrame) -> DataFrame:
    """Least-squares line of deal price on floor area per district."""
    located = locate_deals(deals, pages).where(
        F.col("deal_price").isNotNull() & F.col("area_sqm").isNotNull()
    )
    return linear_fit(located, "deal_price", "area_sqm", by=["district_id"], n_name="n")


def monthly_price_trend_by_city(deals: DataFrame, pages: DataFrame, districts: DataFrame,
                                origin: str = "2023-01-01") -> DataFrame:
    """Fitted line of the monthly median unit price per city over months since ``origin``."""
    located = deals_in_cities(deals, pages, districts).select(
        "city", month_of("signed_at").alias("month"), unit_price().alias("unit_price")
    ).where(F.col("unit_price").isNotNull())
    months = located.select("city", "month").distinct()
    monthly = add_medians(months, located, ["city", "month"], {"m": F.col("unit_price")})
    monthly = monthly.withColumn(
        "month_no", F.months_between("month", F.to_date(F.lit(origin))).cast("double")
    )
    return linear_fit(monthly, "m", "month_no", by=["city"], n_name="n_months")


def monthly_deals_by_district_filled(deals: DataFrame, pages: DataFrame) -> DataFrame:
    """Monthly deal counts and value per district, without gaps between first and last month."""
    counts = locate_deals(deals, pages).groupBy("district_id", month_of("signed_at").alias("month")).agg(
        F.count("*").alias("n_deals"), cents_sum("deal_price").alias("volume_wan")
    )
    return fill_calendar(counts, ["district_id"], "month", "month", zero=["n_deals", "volume_wan"])


def deal_unit_prices(deals: DataFrame) -> DataFrame:
    """Deals with a usable floor area and price, with unit price measures."""
    kept = deals.where((F.col("area_sqm") > 0) & (F.col("deal_price") > 0))
    up = F.col("deal_price") / F.col("area_sqm")
    return kept.select(
        "deal_id", "listing_id", "signed_at", "deal_price", "area_sqm",
        up.alias("unit_price"), (up * 10000).alias("unit_price_cny"),
        (F.col("deal_price") > F.col("list_price")).alias("over_list"),
    )


def deals_complete_cases(deals: DataFrame) -> DataFrame:
    """Deals with list price, area and days on market all present; payment filled."""
    kept = deals.dropna(subset=["list_price", "area_sqm", "days_on_market"])
    return kept.select(
        "deal_id", "listing_id", "signed_at", "deal_price", "list_price", "area_sqm", "days_on_market",
        F.coalesce(trim_lower("payment"), F.lit("unknown")).alias("payment"),
    )


def district_density_report(districts: DataFrame, pages: DataFrame, deals: DataFrame) -> DataFrame:
    """Per district: density, current listings, their deals and deals per 10,000 residents."""
    homes = listing_district(pages)
    listings = homes.groupBy("district_id").agg(F.count("*").alias("n_listings"))
    sold = deals.select("listing_id").join(homes, "listing_id", "inner").groupBy("district_id").agg(
        F.count("*").alias("n_deals")
    )
    out = districts.join(listings, "district_id", "left").join(sold, "district_id", "left")
    pop = F.col("population")
    n_deals = F.coalesce("n_deals", F.lit(0)).cast("bigint")
    return out.select(
        "district_id", "city", "district_name",
        F.when(F.col("area_km2") != 0, pop / F.col("area_km2")).alias("density"),
        F.coalesce("n_listings", F.lit(0)).cast("bigint").alias("n_listings"),
        n_deals.alias("n_deals"),
        F.when(pop != 0, n_deals * 10000 / pop).alias("deals_per_10k"),
    )


# ---------------------------------------------------------------- price index

def index_long_form(district_index: DataFrame) -> DataFrame:
    """The wide monthly index as one row per district and month; null values kept."""
    long = melt(district_index, ["district_id", "year"], INDEX_MONTH_COLUMNS, "col", "index_value")
    month = F.make_date(F.col("year"), F.substring("col", 2, 2).cast("int"), F.lit(1))
    return long.select("district_id", month.alias("month"), "index_value")


def index_vs_deal_price_correlation(district_index: DataFrame, deals: DataFrame, pages: DataFrame) -> DataFrame:
    """Per district, correlation of the official index with the monthly median deal unit price."""
    index = index_long_form(district_index).where(F.col("index_value").isNotNull())
    monthly = locate_deals(deals, pages).select(
        "district_id", month_of("signed_at").alias("month"), unit_price().alias("unit_price")
    ).where(F.col("unit_price").isNotNull())
    monthly = add_medians(monthly.select("district_id", "month").distinct(), monthly,
                          ["district_id", "month"], {"m": F.col("unit_price")})
    matched = index.join(monthly, ["district_id", "month"], "inner")
    return correlation(matched, "index_value", "m", by=["district_id"], n_name="n_months")


def listing_time_to_sale(deals: DataFrame, pages: DataFrame) -> DataFrame:
    """Days from a listing's first page to its first deal, per district and month of sale.

    Listings sold before they were first scraped are left out.  Quartiles
    are exact, interpolated between ranks.
    """
    seen = latest_page(pages, ["district_id"], extra=[F.min("fetched_at").alias("first_seen")])
    sold = deals.groupBy("listing_id").agg(F.min("signed_at").alias("first_deal_at"))
    spans = seen.join(sold, "listing_id", "inner").select(
        "district_id", month_of("first_deal_at").alias("month"),
        F.datediff(F.to_date("first_deal_at"), F.to_date("first_seen")).alias("days"),
    ).where(F.col("days") >= 0)
    keys = ["district_id", "month"]
    counts = spans.groupBy(*keys).agg(F.count("*").alias("n_sold"), F.avg("days").alias("mean_days"))
    quart = exact_quantiles(spans, keys, "days", [0.25, 0.5, 0.75]).select(
        *keys, F.col("q0").alias("q1_days"), F.col("q1").alias("median_days"), F.col("q2").alias("q3_days")
    )
    return join_null_safe(counts, quart, keys, "left").select(
        *keys, "n_sold", "mean_days", "q1_days", "median_days", "q3_days"
    )
