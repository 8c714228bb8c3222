"""Exports and loads: partitioned deal archives, CSV and JSON-lines exchange."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hearth.schemas import AGENTS, DEALS, INQUIRIES
from hearth.sources.files import (
    assert_same_rows,
    read_csv,
    read_json_lines,
    read_partitioned,
    write_csv,
    write_partitioned,
)

DEALS_ARCHIVE = T.StructType(
    DEALS.fields + [T.StructField("deal_year", T.IntegerType()), T.StructField("deal_month", T.IntegerType())]
)


def export_deals_partitioned(spark: SparkSession, deals: DataFrame, path: str, overwrite: bool = False) -> DataFrame:
    """Archive deals by year and month of signing, read them back and check them.

    Refuses to replace an existing folder unless ``overwrite``.  Returns the
    rows read back, which carry the partition columns deal_year and
    deal_month; raises when they differ from the source.
    """
    partitions = {"deal_year": F.year("signed_at"), "deal_month": F.month("signed_at")}
    write_partitioned(deals, path, partitions, overwrite=overwrite)
    back = read_partitioned(spark, path, DEALS_ARCHIVE)
    expected = deals.select("*", *[c.alias(n) for n, c in partitions.items()])
    assert_same_rows(expected, back, DEALS_ARCHIVE.fieldNames())
    return back


def agents_csv_roundtrip(spark: SparkSession, agents: DataFrame, path: str) -> DataFrame:
    """Export agents as CSV with a header and load them back under the declared schema."""
    write_csv(agents, path)
    return read_csv(spark, path, AGENTS)


def load_inquiries_json_lines(spark: SparkSession, path: str, quarantine: str):
    """Load inquiries delivered as JSON lines; unparseable lines go to ``quarantine``.

    Returns ``(rows, counts)`` with counts of good and bad lines.
    """
    return read_json_lines(spark, path, INQUIRIES, quarantine)
