"""Streaming versions of the market jobs.

The price history and the alerts are stored tables into which each batch is
merged (:class:`~hearth.sources.bucketed.BucketedTable`).  Counts and sessions
are append-only change logs, one folder per micro-batch id, read back through a
view that keeps the latest row per key.  Both are idempotent under the retries
of ``foreachBatch``: a batch that comes again leaves the same table, so a restart
neither loses nor double-counts anything.
"""

from __future__ import annotations

from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from hearth.functions.text import trim_lower
from hearth.operators.latest import latest_per_key
from hearth.plans.alerts import price_drop_alerts, silences
from hearth.plans.common import area_sqm, built_year, price_wan, with_district_attrs
from hearth.plans.prices import WINNER_ORDER
from hearth.schemas import DEALS, INQUIRIES, LISTING_PAGES, PRICE_CHANGES, WITHDRAWALS
from hearth.sources.bucketed import BucketedTable

# A window takes in what follows within its gap; silence of the whole 30 minutes ends a session.
SESSION_GAP = "29 minutes 59 seconds 999 milliseconds 999 microseconds"
INGEST_COLUMNS = [
    "fetch_id", "listing_id", "fetched_at", "district_id", "city",
    "price_wan", "area_sqm", "built_year", "valid",
]


def _source(spark: SparkSession, path: str, schema, files_per_batch: int | None) -> DataFrame:
    """The files below ``path``; a batch takes all that have come, or at most ``files_per_batch``.

    A writer may cut the same rows into few files or many, so a limit makes the number of batches,
    each with its own cost, follow the writer's tasks.
    """
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(path)


def _start(writer, checkpoint: str, once: bool) -> StreamingQuery:
    writer = writer.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if once else writer.trigger(processingTime="1 minute")
    return writer.start()


# ---------------------------------------------------------------- listing pages

def start_listing_pages_ingest(
    spark: SparkSession, source: str, districts: DataFrame, out: str, checkpoint: str,
    once: bool = True, files_per_batch: int | None = None,
) -> StreamingQuery:
    """Append each new distinct fetch, parsed, to the Parquet table at ``out``.

    A batch leaves out fetches that other batches wrote, looked up among
    pages of the same time span.  No page is dropped as late, whatever
    dates others carry.  A batch that is tried again replaces its own rows.
    """
    pages = _source(spark, source, LISTING_PAGES, files_per_batch)

    def ingest(batch: DataFrame, batch_id: int) -> None:
        fresh = batch.dropDuplicates(["fetch_id"])
        written = _written(spark, out)
        if written is not None:
            first, last = batch.agg(F.min("fetched_at"), F.max("fetched_at")).first()
            known = written.where((F.col("batch_id") != batch_id) & (F.col("fetched_at").between(first, last) | F.col("fetched_at").isNull()))
            fresh = fresh.join(known.select("fetch_id"), "fetch_id", "left_anti")
        parsed = fresh.select(
            "fetch_id", "listing_id", "fetched_at", "district_id",
            price_wan().alias("price_wan"), area_sqm().alias("area_sqm"), built_year().alias("built_year"),
        )
        parsed = with_district_attrs(parsed, districts, ["city"])
        valid = F.coalesce((F.col("price_wan") > 0) & (F.col("area_sqm") > 0), F.lit(False))
        parsed.withColumn("valid", valid).select(*INGEST_COLUMNS).write.mode("overwrite").parquet(f"{out}/batch_id={batch_id}")

    return _start(pages.writeStream.foreachBatch(ingest), checkpoint, once)


def _written(spark: SparkSession, out: str) -> DataFrame | None:
    """What earlier batches wrote to ``out``; None before the first one."""
    try:
        return _log(spark, out)
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def read_listing_pages_ingest(spark: SparkSession, out: str) -> DataFrame:
    return _log(spark, out).select(*INGEST_COLUMNS)


# ---------------------------------------------------------------- change logs

def _append_batch(out: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("batch_id", F.lit(batch_id).cast("bigint")).write.mode("overwrite") \
            .parquet(f"{out}/batch_id={batch_id}")
    return write


def _log(spark: SparkSession, out: str) -> DataFrame:
    return spark.read.option("basePath", out).parquet(f"{out}/batch_id=*")


# ---------------------------------------------------------------- hourly inquiries

def start_hourly_inquiries(
    spark: SparkSession, source: str, out: str, checkpoint: str,
    once: bool = True, files_per_batch: int | None = None,
) -> StreamingQuery:
    """Count distinct inquiries per normalized channel and hour, whatever the arrival order.

    Repeats are removed by inquiry id before counting, so a repeat that
    arrives in a later batch is not counted twice.  No inquiry is dropped
    as late; the ids seen so far stay in state.  Each batch appends
    the windows it changed, with their new totals, to the change log at ``out``.
    """
    inquiries = _source(spark, source, INQUIRIES, files_per_batch)
    counts = (
        inquiries.dropDuplicates(["inquiry_id"])
        .groupBy(trim_lower("channel").alias("channel_key"), F.date_trunc("hour", "ts").cast("timestamp_ntz").alias("window_start"))
        .agg(F.count("*").alias("n"))
    )
    writer = counts.writeStream.outputMode("update").foreachBatch(_append_batch(out))
    return _start(writer, checkpoint, once)


def read_hourly_inquiries(spark: SparkSession, out: str) -> DataFrame:
    """Current count per channel and hour: the latest batch's total for each window."""
    log = _log(spark, out)
    return latest_per_key(log, ["channel_key", "window_start"], ["batch_id", "n"], ["n"]).select(
        "channel_key", "window_start", "n"
    )


# ---------------------------------------------------------------- sessions

def start_inquiry_sessions(
    spark: SparkSession, source: str, out: str, checkpoint: str,
    once: bool = True, files_per_batch: int | None = None,
) -> StreamingQuery:
    """Group each visitor's inquiries into sessions split by 30 minutes of silence.

    Session windows merge as late inquiries arrive, and none is dropped as
    late.  Spark emits such windows only as the complete table, so every
    batch records all sessions and the latest batch is the current answer.
    """
    inquiries = _source(spark, source, INQUIRIES, files_per_batch)
    sessions = (
        inquiries.dropDuplicates(["inquiry_id"])
        .groupBy("visitor_id", F.session_window("ts", SESSION_GAP).alias("s"))
        .agg(F.count("*").alias("n_inquiries"), F.collect_set("listing_id").alias("listings"), F.max("ts").alias("last"))
        .select(
            "visitor_id",
            F.col("s.start").cast("timestamp_ntz").alias("session_start"),
            (F.col("last") + F.expr("interval 30 minutes")).cast("timestamp_ntz").alias("session_end"),
            "n_inquiries",
            F.size("listings").cast("bigint").alias("n_listings"),
        )
    )
    writer = sessions.writeStream.outputMode("complete").foreachBatch(_append_batch(out))
    return _start(writer, checkpoint, once)


def read_inquiry_sessions(spark: SparkSession, out: str) -> DataFrame:
    """Sessions written by :func:`start_inquiry_sessions`."""
    log = _log(spark, out)
    log = log.where(F.col("batch_id") == log.select(F.max("batch_id")).scalar())
    return log.select(
        "visitor_id", "session_start", "session_end", "n_inquiries", "n_listings"
    )


# ---------------------------------------------------------------- price history

PRICE_HISTORY = "listing_id long, changed_at timestamp_ntz, new_price double, source string, recorded_at timestamp_ntz"


def _merge_prices(table: BucketedTable, changes: DataFrame, touched: list[int]) -> DataFrame:
    """What the buckets ``touched`` hold once ``changes`` are in: the winning row for each listing and time."""
    both = table.rows(touched).unionByName(changes.select("listing_id", "changed_at", "new_price", "source", "recorded_at"))
    return latest_per_key(both, ["listing_id", "changed_at"], WINNER_ORDER, ["new_price", "source", "recorded_at"])


def start_price_history_upsert(
    spark: SparkSession, source: str, out: str, checkpoint: str,
    once: bool = True, files_per_batch: int | None = None,
) -> StreamingQuery:
    """Keep the clean price history at ``out`` current from the price-change stream.

    The table holds one row for each listing and time: the one recorded last.
    Each batch is merged into the buckets of its listings, so a correction
    replaces the earlier row, and a batch that is tried again changes nothing.
    """
    changes = _source(spark, source, PRICE_CHANGES, files_per_batch)
    table = BucketedTable(spark, out, PRICE_HISTORY)

    def upsert(batch: DataFrame, batch_id: int) -> None:
        touched = table.buckets_of(batch)
        table.replace(_merge_prices(table, batch, touched), touched)

    return _start(changes.writeStream.foreachBatch(upsert), checkpoint, once)


def read_price_history(spark: SparkSession, out: str) -> DataFrame:
    """The upserted table: one row per (listing_id, changed_at)."""
    return BucketedTable(spark, out, PRICE_HISTORY).rows().select(
        "listing_id", "changed_at", F.col("new_price").alias("price"), trim_lower("source").alias("source"), "recorded_at")


# ---------------------------------------------------------------- alerts

def _tagged(spark: SparkSession, sources: dict, files_per_batch: int | None) -> DataFrame:
    """Several streams as one: each row in the column of its kind, the others null."""
    streams = []
    for kind, (path, schema) in sources.items():
        rows = _source(spark, path, schema, files_per_batch)
        streams.append(rows.select(*[
            (F.struct("*") if other == kind else F.lit(None).cast(fields)).alias(other) for other, (_, fields) in sources.items()]))
    return reduce(DataFrame.unionByName, streams)


def _of_kind(batch: DataFrame, kind: str) -> DataFrame:
    return batch.where(F.col(kind).isNotNull()).select(f"{kind}.*")


ASKED = "listing_id long, visitor_id long, ts timestamp_ntz"
PRICE_DROPS = """visitor_id long, listing_id long, changed_at timestamp_ntz, price_before double, price_after double,
    last_inquiry_at timestamp_ntz"""


def start_price_drop_alerts(
    spark: SparkSession, changes: str, inquiries: str, out: str, checkpoint: str,
    once: bool = True, files_per_batch: int | None = None,
) -> StreamingQuery:
    """Keep a table of alerts to visitors whose home got cheaper, from price changes and inquiries.

    What both streams brought so far is kept below ``out``, as either may come
    late: a correction withdraws alerts and an old inquiry adds some.  Each batch
    works out the alerts anew in the buckets of its listings only.
    """
    stream = _tagged(spark, {"price": (changes, PRICE_CHANGES), "inquiry": (inquiries, INQUIRIES)}, files_per_batch)
    prices, asked, alerts = (BucketedTable(spark, f"{out}/{name}", schema) for name, schema in (
        ("prices", PRICE_HISTORY), ("inquiries", ASKED), ("alerts", PRICE_DROPS)))

    def update(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        new_prices, new_asked = _of_kind(batch, "price"), _of_kind(batch, "inquiry").select("listing_id", "visitor_id", "ts")
        priced, inquired = prices.buckets_of(new_prices), asked.buckets_of(new_asked)
        if priced:
            prices.replace(_merge_prices(prices, new_prices, priced), priced)
        if inquired:
            asked.replace(asked.rows(inquired).union(new_asked).distinct(), inquired)
        touched = sorted({*priced, *inquired})
        history = prices.rows(touched).withColumnRenamed("new_price", "price")
        alerts.replace(price_drop_alerts(history, asked.rows(touched)), touched)
        batch.unpersist()

    return _start(stream.writeStream.foreachBatch(update), checkpoint, once)


def read_price_drop_alerts(spark: SparkSession, out: str) -> DataFrame:
    return BucketedTable(spark, f"{out}/alerts", PRICE_DROPS).rows()


MOMENTS = "listing_id long, at timestamp_ntz"
SILENCES = "listing_id long, silent_from timestamp_ntz, alert_at timestamp_ntz, back_at timestamp_ntz"


def start_silent_listing_alerts(
    spark: SparkSession, pages: str, deals: str, withdrawals: str, out: str, checkpoint: str,
    once: bool = True, files_per_batch: int | None = None,
) -> StreamingQuery:
    """Keep a table of homes that should be on offer but had no page for 14 days.

    The times of pages, deals and notices are kept below ``out``, as any may come
    late.  Silences are worked out anew in the buckets of a batch's listings.
    They are stored with the time at which they are due; the latest page of all
    listings is the clock that turns them into alerts.
    """
    kinds = {"page": (pages, LISTING_PAGES, "fetched_at"), "deal": (deals, DEALS, "signed_at"), "notice": (withdrawals, WITHDRAWALS, "withdrawn_at")}
    stream = _tagged(spark, {k: v[:2] for k, v in kinds.items()}, files_per_batch)
    moments = {k: BucketedTable(spark, f"{out}/{k}s", MOMENTS) for k in kinds}
    quiet = BucketedTable(spark, f"{out}/silences", SILENCES)

    def update(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        touched: set[int] = set()
        for kind, (_, _, at) in kinds.items():
            new = _of_kind(batch, kind).select("listing_id", F.col(at).alias("at"))
            buckets = moments[kind].buckets_of(new)
            if buckets:
                moments[kind].replace(moments[kind].rows(buckets).union(new).distinct(), buckets)
            touched |= set(buckets)
        quiet.replace(silences(*[moments[k].rows(touched) for k in kinds]), touched)
        batch.unpersist()

    return _start(stream.writeStream.foreachBatch(update), checkpoint, once)


def read_silent_listing_alerts(spark: SparkSession, out: str) -> DataFrame:
    """The alerts due by the latest page that has come in."""
    clock = BucketedTable(spark, f"{out}/pages", MOMENTS).rows().select(F.max("at")).scalar()
    return BucketedTable(spark, f"{out}/silences", SILENCES).rows().where(F.col("alert_at") <= clock)
