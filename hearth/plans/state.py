"""A listing-state table kept current by merging batches of fetched pages.

The table lives in a folder as numbered versions: ``state/v=<n>`` holds
the full state after merge n, ``seen/v=<n>`` the fetch ids first merged by
it, and ``commits/v=<n>`` a one-row marker written last.  Readers use the
newest committed version, so a merge that fails half way leaves the
previous version in place and can simply be run again.  Fetch ids already
merged are skipped, which makes merging the same batch twice a no-op.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hearth.plans.common import PAGE_ORDER, area_sqm, distinct_fetches, latest_page, month_of, price_wan

STATE_COLUMNS = ["listing_id", "fetch_id", "fetched_at", "price_wan", "area_sqm", "first_seen", "last_seen", "n_fetches"]
PUBLIC_COLUMNS = ["listing_id", "fetch_id", "price_wan", "area_sqm", "first_seen", "last_seen", "n_fetches"]
COMMIT_SCHEMA = T.StructType([T.StructField("version", T.LongType()), T.StructField("label", T.StringType())])


def summarize(fetches: DataFrame) -> DataFrame:
    """Per listing: its latest fetch's parsed values and the span and count of its fetches."""
    latest = latest_page(
        fetches, ["fetch_id", "fetched_at", "total_price", "area"],
        extra=[F.min("fetched_at").alias("first_seen"), F.max("fetched_at").alias("last_seen"),
               F.count("*").alias("n_fetches")],
    )
    return latest.select(
        "listing_id", "fetch_id", "fetched_at", price_wan().alias("price_wan"), area_sqm().alias("area_sqm"),
        "first_seen", "last_seen", "n_fetches",
    )


def merge(state: DataFrame, delta: DataFrame) -> DataFrame:
    """Combine stored state with the summary of new fetches, listing by listing."""
    s, d = state.alias("s"), delta.alias("d")
    joined = s.join(d, F.col("s.listing_id") == F.col("d.listing_id"), "full")
    newer = F.col("d.fetch_id").isNotNull() & (
        F.col("s.fetch_id").isNull()
        | (F.struct(*[F.col(f"d.{c}") for c in PAGE_ORDER]) > F.struct(*[F.col(f"s.{c}") for c in PAGE_ORDER]))
    )

    def pick(c):
        return F.when(newer, F.col(f"d.{c}")).otherwise(F.col(f"s.{c}")).alias(c)

    return joined.select(
        F.coalesce("s.listing_id", "d.listing_id").alias("listing_id"),
        pick("fetch_id"), pick("fetched_at"), pick("price_wan"), pick("area_sqm"),
        F.least("s.first_seen", "d.first_seen").alias("first_seen"),
        F.greatest("s.last_seen", "d.last_seen").alias("last_seen"),
        (F.coalesce("s.n_fetches", F.lit(0)) + F.coalesce("d.n_fetches", F.lit(0))).cast("bigint").alias("n_fetches"),
    )


def _ids(fetches: DataFrame) -> DataFrame:
    return fetches.select("fetch_id", month_of("fetched_at").alias("fetch_month"))


class ListingState:
    """The versioned listing-state table in folder ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")

    def version(self) -> int | None:
        try:
            commits = self.spark.read.schema(COMMIT_SCHEMA).parquet(f"{self.root}/commits")
        except AnalysisException as e:
            if e.getCondition() != "PATH_NOT_FOUND":
                raise
            return None
        v = commits.agg(F.max("version")).first()[0]
        return None if v is None else int(v)

    def read(self) -> DataFrame:
        v = self.version()
        if v is None:
            raise FileNotFoundError(f"no committed listing state under {self.root}")
        return self.spark.read.parquet(f"{self.root}/state/v={v}").select(*STATE_COLUMNS)

    def _seen(self, upto: int) -> DataFrame:
        seen = self.spark.read.option("basePath", f"{self.root}/seen").parquet(f"{self.root}/seen/v=*")
        return seen.where(F.col("v") <= upto).select("fetch_id", "fetch_month")

    def _commit(self, state: DataFrame, new_ids: DataFrame, version: int, label: str) -> None:
        state.write.mode("overwrite").parquet(f"{self.root}/state/v={version}")
        # Merged fetch ids, filed by month of fetch: a retried fetch repeats
        # its fetched_at, so a batch only needs the months it contains.
        new_ids.write.mode("overwrite").partitionBy("fetch_month").parquet(f"{self.root}/seen/v={version}")
        marker = self.spark.createDataFrame([(version, label)], COMMIT_SCHEMA)
        marker.coalesce(1).write.mode("overwrite").parquet(f"{self.root}/commits/v={version}")

    def create(self, pages: DataFrame, label: str = "initial") -> None:
        """Start the table from an initial load of pages."""
        if self.version() is not None:
            raise FileExistsError(f"listing state already exists under {self.root}")
        fetches = distinct_fetches(pages.select("fetch_id", "listing_id", "fetched_at", "total_price", "area"))
        self._commit(summarize(fetches), _ids(fetches), 0, label)

    def merge_batch(self, pages: DataFrame, label: str = "") -> int:
        """Upsert a batch of pages keyed by listing_id; returns the new version."""
        current = self.version()
        if current is None:
            raise FileNotFoundError(f"create the listing state under {self.root} first")
        fetches = distinct_fetches(pages.select("fetch_id", "listing_id", "fetched_at", "total_price", "area"))
        keyed = fetches.withColumn("fetch_month", month_of("fetched_at"))
        new = keyed.join(self._seen(current), ["fetch_id", "fetch_month"], "left_anti").drop("fetch_month")
        merged = merge(self.read(), summarize(new))
        self._commit(merged, _ids(new), current + 1, label)
        return current + 1


def rebuild_by_month(spark: SparkSession, pages: DataFrame, root: str, start: str) -> DataFrame:
    """Create the state from pages fetched before ``start``, then merge the rest month by month of arrival."""
    table = ListingState(spark, root)
    table.create(pages.where(F.col("fetched_at") < F.lit(start).cast("timestamp_ntz")), f"before {start}")
    rest = pages.where(F.col("fetched_at") >= F.lit(start).cast("timestamp_ntz"))
    month = F.date_trunc("month", "ingested_at")
    # The arrival months form the merge schedule: a few dozen values.
    for row in rest.select(month.alias("m")).distinct().orderBy("m").collect():
        start_m = F.lit(row.m).cast("timestamp_ntz")
        batch = rest.where((F.col("ingested_at") >= start_m) & (F.col("ingested_at") < F.add_months(start_m, 1).cast("timestamp_ntz")))
        table.merge_batch(batch, str(row.m))
    return table.read().select(*PUBLIC_COLUMNS)
