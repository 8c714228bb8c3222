"""Text formats and partitioned Parquet folders.

CSV and JSON lines are read under a declared schema, never inferred.  CSV
reads fail on a malformed row; JSON-lines reads set unparseable lines aside
with their text so a few broken lines do not stop a load.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hearth.sources.tables import read_parquet_checked

# Timestamps in text files: ISO date and time with microseconds, no zone.
TEXT_TIMESTAMP = "yyyy-MM-dd HH:mm:ss.SSSSSS"
JSON_TIMESTAMP = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"
CORRUPT = "_corrupt_record"

# Standard CSV: quotes doubled inside quoted fields, white space kept as is,
# a null written as an empty unquoted field and empty text as "".
CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": TEXT_TIMESTAMP,
    "timestampFormat": TEXT_TIMESTAMP,
}
# On read, an unquoted empty field is null and a quoted "" is empty text;
# the null marker is set to a control character no text field holds.
CSV_READ_NULL = "\u0001"


class CorruptInput(ValueError):
    """Rows or lines that do not match the declared schema."""


def write_csv(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write ``df`` as a CSV folder with a header row."""
    df.write.mode(mode).options(**CSV_OPTIONS).csv(path)


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a CSV folder under ``schema``; a malformed row fails the read."""
    return (
        spark.read.schema(schema)
        .options(**CSV_OPTIONS)
        .option("nullValue", CSV_READ_NULL)
        .option("multiLine", "true")
        .option("enforceSchema", "false")
        .option("mode", "FAILFAST")
        .csv(path)
    )


def write_json_lines(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write one JSON object per row and line."""
    df.write.mode(mode).option("timestampNTZFormat", JSON_TIMESTAMP).option("ignoreNullFields", "false").json(path)


def read_json_lines(spark: SparkSession, path: str, schema: T.StructType, quarantine: str | None = None):
    """Read JSON lines under ``schema``, setting aside lines that do not parse.

    Returns ``(rows, counts)``: the well-formed rows and a dict with the
    number of ``good`` and ``bad`` lines.  With ``quarantine`` the bad
    lines are written there, as text, for inspection.
    """
    with_corrupt = T.StructType(schema.fields + [T.StructField(CORRUPT, T.StringType())])
    options = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": CORRUPT, "timestampNTZFormat": JSON_TIMESTAMP}
    # Lines are read as text and parsed in one expression, so the line text
    # stays available for the quarantine.
    lines = spark.read.text(path).where(F.length(F.trim("value")) > 0)
    parsed = lines.select("value", F.from_json("value", with_corrupt, options).alias("r"))
    ok = F.col(f"r.{CORRUPT}").isNull() & F.col("r").isNotNull()
    if quarantine:
        parsed.where(~ok).select(F.col("value").alias("line")).write.mode("errorifexists").parquet(quarantine)
    tally = parsed.agg(F.count(F.when(ok, 1)).alias("good"), F.count(F.when(~ok, 1)).alias("bad")).first()
    good = parsed.where(ok).select(*[F.col(f"r.{c}").alias(c) for c in schema.fieldNames()])
    return good, {"good": tally["good"], "bad": tally["bad"]}


def write_partitioned(
    df: DataFrame, path: str, partitions: dict[str, Column], overwrite: bool = False
) -> None:
    """Write Parquet partitioned by derived columns.

    Rows are rebalanced on the partition values first (skewed values are
    split by adaptive execution) so each folder gets a few large files.
    Refuses to replace an existing folder unless ``overwrite``.
    """
    out = df.select("*", *[c.alias(n) for n, c in partitions.items()])
    (out.hint("rebalance", *partitions)
        .write.mode("overwrite" if overwrite else "errorifexists")
        .partitionBy(*partitions).parquet(path))


def read_partitioned(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a partitioned folder under ``schema`` (partition columns included, typed as declared)."""
    return spark.read.schema(schema).parquet(path).select(*schema.fieldNames())


def fingerprint(df: DataFrame, cols: Sequence[str] | None = None) -> tuple[int, int]:
    """Row count and order-independent content checksum of ``df``.

    The checksum sums a 64-bit hash of every row, so two tables with the
    same rows, each as often, get the same value; computed in one pass with
    partial sums, without shuffling the rows.
    """
    cols = list(cols or df.columns)
    row_hash = F.xxhash64(*[F.col(c) for c in cols]).cast("decimal(38,0)")
    r = df.agg(F.count("*").alias("n"), F.coalesce(F.sum(row_hash), F.lit(0)).alias("h")).first()
    return int(r["n"]), int(r["h"])


def assert_same_rows(expected: DataFrame, actual: DataFrame, cols: Sequence[str] | None = None) -> None:
    """Fail when two tables do not hold the same multiset of rows."""
    a, b = fingerprint(expected, cols), fingerprint(actual, cols)
    if a != b:
        raise CorruptInput(f"tables differ: expected (rows, checksum) {a}, read back {b}")


def read_table(spark: SparkSession, path: str, fmt: str, schema: T.StructType) -> DataFrame:
    """Read Parquet, CSV or JSON lines under a declared schema.

    Parquet is checked against the schema from its footers; CSV fails on a
    malformed row; JSON lines drop unparseable lines (use
    :func:`read_json_lines` to keep them aside and count them).
    """
    if fmt == "parquet":
        return read_parquet_checked(spark, path, schema)
    if fmt == "csv":
        return read_csv(spark, path, schema)
    if fmt == "json":
        return read_json_lines(spark, path, schema)[0]
    raise ValueError(f"unsupported format {fmt!r}")


def write_table(df: DataFrame, path: str, fmt: str, partition_by: Sequence[str] = (), mode: str = "errorifexists") -> None:
    """Write Parquet, CSV or JSON lines; replaces an existing folder only with ``mode="overwrite"``."""
    writer = df.write.mode(mode)
    if partition_by:
        writer = df.hint("rebalance", *partition_by).write.mode(mode).partitionBy(*partition_by)
    if fmt == "parquet":
        writer.parquet(path)
    elif fmt == "csv":
        writer.options(**CSV_OPTIONS).csv(path)
    elif fmt == "json":
        writer.option("timestampNTZFormat", JSON_TIMESTAMP).option("ignoreNullFields", "false").json(path)
    else:
        raise ValueError(f"unsupported format {fmt!r}")
