"""Files, the partitioned archive, the listing-state upserts and the nightly run."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from hearth import jobs
from hearth.plans.exports import export_deals_partitioned
from hearth.plans.listings import ingest_listing_pages
from hearth.plans.nightly import NightlyRun, nightly_market_refresh
from hearth.plans.state import ListingState
from hearth.schemas import AGENTS, INQUIRIES, TABLES
from hearth.session import work_dir
from hearth.sources import load
from hearth.sources.files import read_csv, read_json_lines, write_csv


def test_csv_round_trip_keeps_awkward_text(spark):
    # Made-up agent rows: quotes, commas, line breaks, padding, empty vs null.
    rows = [
        (1, "王五", 'Anju, "Realty"', None, 3104, dt.datetime(2023, 1, 2, 3, 4, 5, 678901), " active "),
        (2, "", "line\nbreak", "", None, dt.datetime(2024, 2, 29), None),
        (3, "李 四", "  Xinyu  Homes", "138 0000 0000", 2101, dt.datetime(2023, 12, 31, 23, 59, 59), "LEFT\t"),
    ]
    df = spark.createDataFrame(rows, AGENTS)
    path = f"{work_dir(spark, 'csv-test')}/agents"
    write_csv(df, path)
    back = read_csv(spark, path, AGENTS)
    assert sorted(back.collect()) == sorted(df.collect())
    with pytest.raises(Exception):
        write_csv(df, path)


def test_csv_read_fails_on_malformed_row(spark):
    path = f"{work_dir(spark, 'csv-bad')}/agents"
    # Made-up broken export: the agent id column holds text.
    lines = ["agent_id,agent_name,agency,phone,district_id,joined_at,status",
             "x,y,z,,,2024-01-01 00:00:00.000000,s"]
    spark.createDataFrame([(x,) for x in lines], "value string").coalesce(1).write.text(path)
    with pytest.raises(Exception):
        read_csv(spark, path, AGENTS).collect()


def test_json_lines_quarantine(spark):
    base = work_dir(spark, "jsonl-test")
    good = [(1, 10, 100, dt.datetime(2024, 1, 1, 8, 0, 0, 123000), " App", "  hi 🏠 ", '{"device": "ios"}'),
            (1, 10, 100, dt.datetime(2024, 1, 1, 8, 0, 0, 123000), " App", "  hi 🏠 ", '{"device": "ios"}'),
            (2, 11, 101, dt.datetime(2024, 1, 2), "web", "", None)]
    df = spark.createDataFrame(good, INQUIRIES)
    line = F.to_json(F.struct(*df.columns), {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"})
    # Made-up delivery: one object cut off in the middle.
    broken = spark.createDataFrame([('{"inquiry_id": 3, "listing_id": 1',)], "value string")
    df.select(line.alias("value")).unionByName(broken).write.text(f"{base}/lines")
    rows, counts = read_json_lines(spark, f"{base}/lines", INQUIRIES, f"{base}/bad")
    assert counts == {"good": 3, "bad": 1}
    assert sorted(rows.collect()) == sorted(df.collect())
    assert [r.line for r in spark.read.parquet(f"{base}/bad").collect()] == ['{"inquiry_id": 3, "listing_id": 1']


def test_export_refuses_overwrite(spark, odd):
    deals = load(spark, odd, "deals")
    path = f"{work_dir(spark, 'export-test')}/deals"
    back = export_deals_partitioned(spark, deals, path)
    assert back.count() == deals.count()
    with pytest.raises(Exception):
        export_deals_partitioned(spark, deals, path)
    assert export_deals_partitioned(spark, deals, path, overwrite=True).count() == deals.count()


def test_listing_state_merge_is_idempotent(spark, odd):
    pages = load(spark, odd, "listing_pages")
    table = ListingState(spark, f"{work_dir(spark, 'state-test')}/state")
    cut = F.lit("2024-07-01").cast("timestamp_ntz")
    table.create(pages.where(F.col("fetched_at") < cut))
    later = pages.where(F.col("fetched_at") >= cut)
    table.merge_batch(later)
    once = sorted(table.read().collect())
    table.merge_batch(later)
    assert sorted(table.read().collect()) == once
    expected = jobs.latest_listing_state(spark, odd)
    assert table.read().count() == expected.count()


def _tables(spark, out):
    """Contents of the tables that a refresh folder holds now."""
    run = NightlyRun(spark, "", out, "")
    found = {}
    for r in run.finished().orderBy("finished_at").collect():
        found[r.table_name] = r.path
    state = ListingState(spark, found.pop("listing_state")).read()
    return {"listing_state": sorted(map(repr, state.collect()))} | {
        name: sorted(map(repr, spark.read.parquet(path).collect())) for name, path in found.items()}


def test_nightly_takes_in_added_rows_and_repeats_itself(spark, odd):
    tables = work_dir(spark, "nightly-input")
    out = work_dir(spark, "nightly-test")
    for name in ("listing_pages", "price_changes", "deals", "districts"):
        rows = load(spark, odd, name)
        rows = rows.where("listing_id % 2 = 0") if "listing_id" in rows.columns else rows
        rows.write.parquet(f"{tables}/{name}.parquet")
    first = nightly_market_refresh(spark, tables, out, "monday").collect()
    for name in ("listing_pages", "price_changes", "deals"):
        load(spark, odd, name).where("listing_id % 2 = 1").write.mode("append").parquet(f"{tables}/{name}.parquet")
    assert nightly_market_refresh(spark, tables, out, "monday").collect() == first
    second = nightly_market_refresh(spark, tables, out, "tuesday").collect()
    assert second == nightly_market_refresh(spark, odd, work_dir(spark, "nightly-test"), "only").collect()
    assert second != first
    after = _tables(spark, out)
    assert nightly_market_refresh(spark, tables, out, "wednesday").collect() == second
    assert _tables(spark, out) == after
    clean = NightlyRun(spark, tables, out, "").finished().where("table_name = 'listing_pages_clean'").first().path
    assert spark.read.parquet(clean).columns[-1] == "city"


@pytest.mark.parametrize("stage", ["_ingest", "_state", "_history", "_month_report", "_city_year"])
def test_nightly_resumes_after_a_failed_stage(spark, odd, monkeypatch, stage):
    out = work_dir(spark, "nightly-failure")
    whole = getattr(NightlyRun, stage)

    def fails(self, path):
        whole(self, path)
        raise OSError("made up: the store went away after the tables were written")

    with monkeypatch.context() as m:
        m.setattr(NightlyRun, stage, fails)
        with pytest.raises(OSError):
            nightly_market_refresh(spark, odd, out, "monday")
    before = NightlyRun(spark, odd, out, "").finished().count()
    counts = {r.table_name: r.n_rows for r in nightly_market_refresh(spark, odd, out, "monday").collect()}
    assert NightlyRun(spark, odd, out, "").finished().count() == 6 > before
    assert counts["listing_state"] == load(spark, odd, "listing_pages").select("listing_id").distinct().count()
    assert counts["district_month_report"] == jobs.district_month_report(spark, odd).count()


def test_ingest_writes_its_counts_and_accepts_no_rows(spark, odd):
    base = work_dir(spark, "ingest-test")
    pages = load(spark, odd, "listing_pages")
    n = pages.count()
    _, counts = ingest_listing_pages(spark, f"{odd}/listing_pages.parquet", load(spark, odd, "districts"), f"{base}/full")
    assert spark.read.parquet(f"{base}/full/ingest_counts").first().asDict() == counts
    assert counts["read"] == n == counts["duplicate"] + counts["valid"] + counts["quarantined"]
    pages.limit(0).write.parquet(f"{base}/none.parquet")
    rows, counts = ingest_listing_pages(spark, f"{base}/none.parquet", load(spark, odd, "districts"), f"{base}/empty")
    assert rows.count() == 0 and set(counts.values()) == {0}


def test_reports_of_empty_tables_are_empty(spark, odd):
    tables = work_dir(spark, "no-rows")
    for name in TABLES:
        load(spark, odd, name).limit(0).write.parquet(f"{tables}/{name}.parquet")
    for job in (jobs.district_month_report, jobs.district_absorption_rate, jobs.unsold_share_by_days_listed,
                jobs.agent_price_cut_behaviour, jobs.inquiry_to_deal_conversion, jobs.clean_deals,
                jobs.listing_version_history, jobs.inquiries_by_price_segment):
        assert job(spark, tables).count() == 0, job.__name__


@pytest.mark.parametrize("fmt", ["parquet", "csv", "json"])
def test_each_format_round_trips(spark, odd, fmt):
    from hearth.sources.files import read_table, write_table

    agents = load(spark, odd, "agents")
    path = f"{work_dir(spark, 'fmt-' + fmt)}/agents"
    write_table(agents, path, fmt, partition_by=["status"] if fmt == "parquet" else ())
    if fmt == "parquet":
        back = spark.read.parquet(path).select(*agents.columns)
    else:
        back = read_table(spark, path, fmt, AGENTS)
    assert sorted(back.collect(), key=repr) == sorted(agents.collect(), key=repr)
