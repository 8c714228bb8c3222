"""Declared schemas of the housing-market tables.

Jobs read their inputs under these schemas instead of trusting whatever a
file footer or a text file happens to contain.  Timestamps are local wall
clock time without a zone, hence ``TIMESTAMP_NTZ``.
"""

from __future__ import annotations

from pyspark.sql import types as T

DISTRICTS = T.StructType([
    T.StructField("district_id", T.IntegerType()),
    T.StructField("city", T.StringType()),
    T.StructField("district_name", T.StringType()),
    T.StructField("zone", T.StringType()),
    T.StructField("area_km2", T.DoubleType()),
    T.StructField("population", T.LongType()),
])

INDEX_MONTH_COLUMNS = [f"m{m:02d}" for m in range(1, 13)]

DISTRICT_INDEX = T.StructType(
    [T.StructField("district_id", T.IntegerType()), T.StructField("year", T.IntegerType())]
    + [T.StructField(c, T.DoubleType()) for c in INDEX_MONTH_COLUMNS]
)

AGENTS = T.StructType([
    T.StructField("agent_id", T.LongType()),
    T.StructField("agent_name", T.StringType()),
    T.StructField("agency", T.StringType()),
    T.StructField("phone", T.StringType()),
    T.StructField("district_id", T.IntegerType()),
    T.StructField("joined_at", T.TimestampNTZType()),
    T.StructField("status", T.StringType()),
])

LISTING_PAGES = T.StructType([
    T.StructField("fetch_id", T.LongType()),
    T.StructField("listing_id", T.LongType()),
    T.StructField("fetched_at", T.TimestampNTZType()),
    T.StructField("ingested_at", T.TimestampNTZType()),
    T.StructField("district_id", T.IntegerType()),
    T.StructField("agent_id", T.LongType()),
    T.StructField("title", T.StringType()),
    T.StructField("total_price", T.StringType()),
    T.StructField("area", T.StringType()),
    T.StructField("layout", T.StringType()),
    T.StructField("floor_info", T.StringType()),
    T.StructField("built_year", T.StringType()),
    T.StructField("orientation", T.StringType()),
    T.StructField("decoration", T.StringType()),
    T.StructField("followers", T.IntegerType()),
    T.StructField("tags", T.StringType()),
    T.StructField("description", T.StringType()),
])

PRICE_CHANGES = T.StructType([
    T.StructField("listing_id", T.LongType()),
    T.StructField("changed_at", T.TimestampNTZType()),
    T.StructField("old_price", T.DoubleType()),
    T.StructField("new_price", T.DoubleType()),
    T.StructField("source", T.StringType()),
    T.StructField("recorded_at", T.TimestampNTZType()),
])

DEALS = T.StructType([
    T.StructField("deal_id", T.LongType()),
    T.StructField("listing_id", T.LongType()),
    T.StructField("agent_id", T.LongType()),
    T.StructField("signed_at", T.TimestampNTZType()),
    T.StructField("deal_price", T.DoubleType()),
    T.StructField("list_price", T.DoubleType()),
    T.StructField("area_sqm", T.DoubleType()),
    T.StructField("days_on_market", T.IntegerType()),
    T.StructField("payment", T.StringType()),
])

INQUIRIES = T.StructType([
    T.StructField("inquiry_id", T.LongType()),
    T.StructField("listing_id", T.LongType()),
    T.StructField("visitor_id", T.LongType()),
    T.StructField("ts", T.TimestampNTZType()),
    T.StructField("channel", T.StringType()),
    T.StructField("message", T.StringType()),
    T.StructField("props", T.StringType()),
])

WITHDRAWALS = T.StructType([
    T.StructField("listing_id", T.LongType()),
    T.StructField("withdrawn_at", T.TimestampNTZType()),
    T.StructField("reason", T.StringType()),
    T.StructField("recorded_at", T.TimestampNTZType()),
])

TABLES = {
    "districts": DISTRICTS,
    "district_index": DISTRICT_INDEX,
    "agents": AGENTS,
    "listing_pages": LISTING_PAGES,
    "price_changes": PRICE_CHANGES,
    "deals": DEALS,
    "inquiries": INQUIRIES,
    "withdrawals": WITHDRAWALS,
}
