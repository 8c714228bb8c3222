"""Building blocks shared by the market jobs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hearth.functions.parse import decimal_text, positive_ratio, year_text
from hearth.operators.latest import latest_per_key

# Pages are ordered by fetch time, ties broken by the fetch id.
PAGE_ORDER = ["fetched_at", "fetch_id"]
# Years a building can plausibly have been completed in.
BUILT_YEAR_RANGE = (1900, 2024)


def distinct_fetches(pages: DataFrame) -> DataFrame:
    """One row per fetch; scraper retries repeat whole rows with the same fetch_id."""
    return pages.dropDuplicates(["fetch_id"])


def latest_page(pages: DataFrame, values: Sequence[str], extra: Sequence[Column] = ()) -> DataFrame:
    """Per listing, ``values`` from its latest page (greatest fetched_at, then fetch_id)."""
    return latest_per_key(pages, ["listing_id"], PAGE_ORDER, values, extra)


def listing_district(pages: DataFrame) -> DataFrame:
    """listing_id -> district_id of the listing's latest page."""
    return latest_page(pages, ["district_id"])


def with_district_attrs(df: DataFrame, districts: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Left join district attributes by district_id (a null id matches nothing)."""
    return df.join(districts.select("district_id", *cols), "district_id", "left")


def locate_deals(deals: DataFrame, pages: DataFrame) -> DataFrame:
    """Deals with the district of their listing's latest page; deals without a page drop out."""
    return deals.join(listing_district(pages), "listing_id", "inner")


def price_wan(c: str = "total_price") -> Column:
    return decimal_text(c)


def area_sqm(c: str = "area") -> Column:
    return decimal_text(c)


def built_year(c: str = "built_year") -> Column:
    return year_text(c, *BUILT_YEAR_RANGE)


def unit_price() -> Column:
    """Deal price per square metre, for deals with a positive floor area."""
    return positive_ratio("deal_price", "area_sqm")


def month_of(c: str) -> Column:
    """First day of the calendar month of a timestamp."""
    return F.trunc(F.to_date(F.col(c)), "month")
