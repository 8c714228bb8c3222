"""Runnable jobs: each takes ``(spark, tables_dir)`` and returns a DataFrame.

``tables_dir`` is a folder holding the market tables as ``<name>.parquet``.
Jobs that must write tables write them under a fresh folder inside the
session's shared ``spark.checkpoint.dir`` and return what they wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hearth.plans import agents as A
from hearth.plans import competition as C
from hearth.plans import deals as D
from hearth.plans import estimates, segments, visitors
from hearth.plans import exports as E
from hearth.plans import inquiries as Q
from hearth.plans import listings as L
from hearth.plans import nightly as N
from hearth.plans import outcomes as O
from hearth.plans import prices as P
from hearth.plans import state as S
from hearth.plans import suggestions
from hearth.plans import valuation as V
from hearth.session import work_dir
from hearth.sources import load


def _t(spark: SparkSession, root: str, *names: str) -> list[DataFrame]:
    return [load(spark, root, n) for n in names]


# listing pages
def ingest_listing_pages(spark, root):
    return L.ingest_listing_pages_job(spark, root)


def latest_listing_state(spark, root):
    return L.latest_listing_state(*_t(spark, root, "listing_pages", "districts"))


def coerce_listing_fields(spark, root):
    return L.coerce_listing_fields(*_t(spark, root, "listing_pages"))


def extract_listing_tags(spark, root):
    return L.extract_listing_tags(*_t(spark, root, "listing_pages"))


def profile_listing_pages(spark, root):
    return L.profile_listing_pages(*_t(spark, root, "listing_pages"))


def profile_listing_pages_approx(spark, root):
    return L.profile_listing_pages_approx(*_t(spark, root, "listing_pages"))


def late_arrival_report(spark, root):
    return L.late_arrival_report(*_t(spark, root, "listing_pages"))


def layout_value_counts(spark, root):
    return L.layout_value_counts(*_t(spark, root, "listing_pages"))


def top_listings_by_followers(spark, root):
    return L.top_listings_by_followers(*_t(spark, root, "listing_pages"))


def fill_missing_area_by_district_median(spark, root):
    return L.fill_missing_area_by_district_median(*_t(spark, root, "listing_pages"))


def listings_never_sold(spark, root):
    return L.listings_never_sold(*_t(spark, root, "listing_pages", "deals"))


def listings_seen_both_years(spark, root):
    return L.listings_seen_both_years(*_t(spark, root, "listing_pages"))


def district_listing_supply(spark, root):
    return L.district_listing_supply(*_t(spark, root, "listing_pages"))


def approx_median_unit_ask_by_district(spark, root):
    return L.approx_median_unit_ask_by_district(*_t(spark, root, "listing_pages"))


def description_word_counts_by_city(spark, root):
    return L.description_word_counts_by_city(*_t(spark, root, "listing_pages", "districts"))


# asking prices
def clean_price_history(spark, root):
    return P.clean_price_history_job(spark, root)


def listing_price_steps(spark, root):
    return P.listing_price_steps(*_t(spark, root, "price_changes"))


def deal_asof_asking_price(spark, root):
    return P.deal_asof_asking_price(*_t(spark, root, "deals", "price_changes"))


def inquiries_by_price_segment(spark, root):
    return P.inquiries_by_price_segment(*_t(spark, root, "inquiries", "price_changes"))


def price_cut_stats_by_district(spark, root):
    return P.price_cut_stats_by_district(*_t(spark, root, "price_changes", "listing_pages"))


def budget_vs_asking_at_inquiry(spark, root):
    return P.budget_vs_asking_at_inquiry(*_t(spark, root, "inquiries", "price_changes", "listing_pages"))


# deals
def district_month_report(spark, root):
    return D.district_month_report_job(spark, root)


def city_year_summary(spark, root):
    return D.city_year_summary(*_t(spark, root, "deals", "listing_pages", "districts"))


def deal_discount_by_district(spark, root):
    return D.deal_discount_by_district(*_t(spark, root, "deals", "listing_pages"))


def describe_deal_prices_by_city(spark, root):
    return D.describe_deal_prices_by_city(*_t(spark, root, "deals", "listing_pages", "districts"))


def describe_deal_prices_approx(spark, root):
    return D.describe_deal_prices_approx(*_t(spark, root, "deals", "listing_pages", "districts"))


def payment_value_counts(spark, root):
    return D.payment_value_counts(*_t(spark, root, "deals"))


def top_agents_per_district(spark, root):
    return D.top_agents_per_district(*_t(spark, root, "deals", "listing_pages"))


def unit_price_histogram(spark, root):
    return D.unit_price_histogram(*_t(spark, root, "deals"))


def flag_unit_price_outliers(spark, root):
    return D.flag_unit_price_outliers(*_t(spark, root, "deals", "listing_pages"))


def flag_unit_price_outliers_approx(spark, root):
    return D.flag_unit_price_outliers_approx(*_t(spark, root, "deals", "listing_pages"))


def standardize_unit_price_by_city(spark, root):
    return D.standardize_unit_price_by_city(*_t(spark, root, "deals", "listing_pages", "districts"))


def deals_with_listing_context(spark, root):
    return D.deals_with_listing_context(*_t(spark, root, "deals", "listing_pages", "districts", "agents"))


def deals_pivot_city_payment(spark, root):
    return D.deals_pivot_city_payment(*_t(spark, root, "deals", "listing_pages", "districts"))


def deal_count_cube(spark, root):
    return D.deal_count_cube(*_t(spark, root, "deals", "listing_pages", "districts"))


def feature_correlations_by_city(spark, root):
    return D.feature_correlations_by_city(*_t(spark, root, "deals", "listing_pages", "districts"))


def price_area_fit_by_district(spark, root):
    return D.price_area_fit_by_district(*_t(spark, root, "deals", "listing_pages"))


def monthly_price_trend_by_city(spark, root):
    return D.monthly_price_trend_by_city(*_t(spark, root, "deals", "listing_pages", "districts"))


def monthly_deals_by_district_filled(spark, root):
    return D.monthly_deals_by_district_filled(*_t(spark, root, "deals", "listing_pages"))


def deal_unit_prices(spark, root):
    return D.deal_unit_prices(*_t(spark, root, "deals"))


def deals_complete_cases(spark, root):
    return D.deals_complete_cases(*_t(spark, root, "deals"))


def district_density_report(spark, root):
    return D.district_density_report(*_t(spark, root, "districts", "listing_pages", "deals"))


def index_long_form(spark, root):
    return D.index_long_form(*_t(spark, root, "district_index"))


def index_vs_deal_price_correlation(spark, root):
    return D.index_vs_deal_price_correlation(*_t(spark, root, "district_index", "deals", "listing_pages"))


# inquiries
def dedupe_inquiries(spark, root):
    return Q.dedupe_inquiries(*_t(spark, root, "inquiries"))


def channel_value_counts(spark, root):
    return Q.channel_value_counts(*_t(spark, root, "inquiries"))


def extract_inquiry_props(spark, root):
    return Q.extract_inquiry_props(*_t(spark, root, "inquiries"))


def inquired_and_sold_listings(spark, root):
    return Q.inquired_and_sold_listings(*_t(spark, root, "inquiries", "deals"))


def inquiry_message_word_counts(spark, root):
    return Q.inquiry_message_word_counts(*_t(spark, root, "inquiries"))


def daily_inquiries_gap_filled(spark, root):
    return Q.daily_inquiries_gap_filled(*_t(spark, root, "inquiries"))


def rolling_daily_inquiries(spark, root):
    return Q.rolling_daily_inquiries(*_t(spark, root, "inquiries"))


def approx_distinct_visitors_per_listing(spark, root):
    return Q.approx_distinct_visitors_per_listing(*_t(spark, root, "inquiries"))


# agents
def normalize_agent_attributes(spark, root):
    return A.normalize_agent_attributes(*_t(spark, root, "agents"))


def agent_scorecard(spark, root):
    return A.agent_scorecard(*_t(spark, root, "agents", "deals", "inquiries", "listing_pages"))


def agents_without_deals(spark, root):
    return A.agents_without_deals(*_t(spark, root, "agents", "deals"))


def agents_active_2023_not_2024(spark, root):
    return A.agents_active_2023_not_2024(*_t(spark, root, "deals", "agents"))


def listing_funnel(spark, root):
    return L.listing_funnel(*_t(spark, root, "listing_pages", "price_changes", "inquiries", "deals"))


# exports and loads
def export_deals_partitioned(spark, root):
    path = f"{work_dir(spark, 'export_deals_partitioned')}/deals"
    return E.export_deals_partitioned(spark, load(spark, root, "deals"), path)


def read_agents_csv_roundtrip(spark, root):
    path = f"{work_dir(spark, 'read_agents_csv_roundtrip')}/agents_csv"
    return E.agents_csv_roundtrip(spark, load(spark, root, "agents"), path)


def upsert_listing_state(spark, root):
    folder = f"{work_dir(spark, 'upsert_listing_state')}/listing_state"
    return S.rebuild_by_month(spark, load(spark, root, "listing_pages"), folder, "2024-01-01")


def nightly_market_refresh(spark, root):
    return N.nightly_market_refresh(spark, root, work_dir(spark, "nightly_market_refresh"), "first")


def listing_time_to_sale(spark, root):
    return D.listing_time_to_sale(*_t(spark, root, "deals", "listing_pages"))


# what becomes of listings
def district_absorption_rate(spark, root):
    return O.district_absorption_rate(*_t(spark, root, "listing_pages", "deals", "withdrawals"))


def unsold_share_by_days_listed(spark, root):
    return O.unsold_share_by_days_listed(*_t(spark, root, "listing_pages", "deals", "withdrawals", "districts"))


def withdrawal_reasons_by_district(spark, root):
    return O.withdrawal_reasons_by_district(*_t(spark, root, "listing_pages", "deals", "withdrawals"))


def agent_price_cut_behaviour(spark, root):
    return O.agent_price_cut_behaviour(*_t(spark, root, "price_changes", "listing_pages", "deals"))


def inquiry_to_deal_conversion(spark, root):
    return O.inquiry_to_deal_conversion(*_t(spark, root, "inquiries", "deals"))


def clean_deals(spark, root):
    return O.write_clean_deals(spark, load(spark, root, "deals"), work_dir(spark, "clean_deals"))


def listing_version_history(spark, root):
    path = f"{work_dir(spark, 'listing_version_history')}/listing_versions"
    history = O.listing_version_history(load(spark, root, "listing_pages"))
    history.write.parquet(path)
    return spark.read.schema(history.schema).parquet(path)


# what homes are worth
def comparable_sales(spark, root):
    return V.comparable_sales(*_t(spark, root, "listing_pages", "deals", "withdrawals"))


def quality_adjusted_price_index(spark, root):
    return V.quality_adjusted_price_index(*_t(spark, root, "deals", "listing_pages", "districts"))


def price_trend_breaks(spark, root):
    return V.price_trend_breaks(*_t(spark, root, "deals", "listing_pages"))


def estimate_listing_values(spark, root):
    return estimates.estimate_listing_values(*_t(spark, root, "listing_pages", "deals", "districts"))


# competition between homes
def peak_competing_listings(spark, root):
    return C.peak_competing_listings(*_t(spark, root, "listing_pages", "deals", "withdrawals"))


def listings_sharing_visitors(spark, root):
    return C.listings_sharing_visitors(*_t(spark, root, "inquiries"))


def same_home_relisted(spark, root):
    return C.same_home_relisted(*_t(spark, root, "listing_pages"))


def home_segments(spark, root):
    return segments.home_segments(*_t(spark, root, "listing_pages"))


def visitors_any_period(spark, root):
    path = f"{work_dir(spark, 'visitors_any_period')}/daily_visitors"
    return visitors.visitors_any_period(spark, *_t(spark, root, "inquiries", "listing_pages"), path)


def homes_for_each_buyer(spark, root):
    path = f"{work_dir(spark, 'homes_for_each_buyer')}/suggestions"
    found = suggestions.homes_for_each_buyer(*_t(spark, root, "inquiries", "listing_pages", "deals", "withdrawals"))
    found.write.parquet(path)
    return spark.read.schema(found.schema).parquet(path)
