"""Streaming jobs over hand-made files: late, repeated and out-of-order inquiries."""

import datetime as dt

import pytest

from hearth.schemas import DEALS, INQUIRIES, LISTING_PAGES, PRICE_CHANGES, WITHDRAWALS
from hearth.session import work_dir
from hearth.streaming import jobs as S
from test_valuation import table


def _row(i, visitor, ts, channel="app"):
    return (i, 7, visitor, ts, channel, None, None)


def _drop(spark, rows, folder):
    spark.createDataFrame(rows, INQUIRIES).coalesce(1).write.mode("append").parquet(folder)


def test_hourly_counts_accept_late_and_repeated_rows(spark):
    base = work_dir(spark, "stream-hourly-test")
    t = dt.datetime(2024, 3, 1, 10, 5)
    batches = [
        [_row(1, 1, t), _row(2, 1, t + dt.timedelta(minutes=10), " App")],
        # Made-up arrivals: a repeat of id 1 and an inquiry three days older than anything seen.
        [_row(1, 1, t), _row(3, 2, t - dt.timedelta(days=3), "WEB ")],
        [_row(4, 2, t + dt.timedelta(minutes=50))],
    ]
    for i, rows in enumerate(batches):
        _drop(spark, rows, f"{base}/src")
        q = S.start_hourly_inquiries(spark, f"{base}/src", f"{base}/out", f"{base}/ckpt")
        q.awaitTermination()
    got = sorted((r.channel_key, r.window_start, r.n) for r in S.read_hourly_inquiries(spark, base + "/out").collect())
    assert got == [
        ("app", dt.datetime(2024, 3, 1, 10), 3),
        ("web", dt.datetime(2024, 2, 27, 10), 1),
    ]


def test_sessions_merge_when_a_gap_is_filled_late(spark):
    base = work_dir(spark, "stream-sessions-test")
    t = dt.datetime(2024, 3, 1, 10, 0)
    # Two sessions 40 minutes apart; a late inquiry in between joins them.
    _drop(spark, [_row(1, 9, t), _row(2, 9, t + dt.timedelta(minutes=40))], f"{base}/src")
    S.start_inquiry_sessions(spark, f"{base}/src", f"{base}/out", f"{base}/ckpt").awaitTermination()
    assert S.read_inquiry_sessions(spark, f"{base}/out").count() == 2
    _drop(spark, [_row(3, 9, t + dt.timedelta(minutes=20)), _row(1, 9, t)], f"{base}/src")
    S.start_inquiry_sessions(spark, f"{base}/src", f"{base}/out", f"{base}/ckpt").awaitTermination()
    rows = S.read_inquiry_sessions(spark, f"{base}/out").collect()
    assert [(r.session_start, r.session_end, r.n_inquiries, r.n_listings) for r in rows] == [
        (t, t + dt.timedelta(minutes=70), 3, 1)
    ]


def test_sessions_split_at_thirty_minutes_of_silence(spark):
    base = work_dir(spark, "stream-gap-test")
    t, half_hour, instant = dt.datetime(2024, 3, 1, 10), dt.timedelta(minutes=30), dt.timedelta(milliseconds=1)
    gaps = {1: half_hour - instant, 2: half_hour, 3: half_hour + instant}
    rows = [_row(10 * v + i, v, t + i * gap) for v, gap in gaps.items() for i in range(2)]
    _drop(spark, rows, f"{base}/src")
    S.start_inquiry_sessions(spark, f"{base}/src", f"{base}/out", f"{base}/ckpt").awaitTermination()
    got = S.read_inquiry_sessions(spark, f"{base}/out").collect()
    assert {v: sum(r.visitor_id == v for r in got) for v in gaps} == {1: 1, 2: 2, 3: 2}
    assert {r.session_end for r in got if r.visitor_id == 2} == {t + half_hour, t + 2 * half_hour}


def test_pages_survive_a_page_from_the_future(spark):
    base = work_dir(spark, "stream-pages-test")
    districts = spark.createDataFrame([(101, "A")], "district_id int, city string")

    def page(fetch_id, fetched_at):
        # Made-up pages, one of them with an impossible date.
        values = {"fetch_id": fetch_id, "listing_id": 1, "fetched_at": fetched_at, "district_id": 101, "total_price": "300", "area": "90"}
        return tuple(values.get(f.name) for f in LISTING_PAGES.fields)

    t = dt.datetime(2024, 3, 1)
    batches = [[page(1, t), page(2, dt.datetime(2099, 1, 1))], [page(3, t), page(1, t)], [page(4, t - dt.timedelta(days=31)), page(2, dt.datetime(2099, 1, 1))]]
    for rows in batches:  # each a restart
        spark.createDataFrame(rows, LISTING_PAGES).coalesce(1).write.mode("append").parquet(f"{base}/src")
        S.start_listing_pages_ingest(spark, f"{base}/src", districts, f"{base}/out", f"{base}/ckpt").awaitTermination()
    assert sorted(r.fetch_id for r in S.read_listing_pages_ingest(spark, f"{base}/out").collect()) == [1, 2, 3, 4]


# Each job's stream over some folders, and what it reads from them.
STREAMS = {
    "hourly": (S.start_hourly_inquiries, [INQUIRIES]),
    "sessions": (S.start_inquiry_sessions, [INQUIRIES]),
    "history": (S.start_price_history_upsert, [PRICE_CHANGES]),
    "price drops": (S.start_price_drop_alerts, [PRICE_CHANGES, INQUIRIES]),
    "silences": (S.start_silent_listing_alerts, [LISTING_PAGES, DEALS, WITHDRAWALS]),
    "pages": (lambda spark, source, *to: S.start_listing_pages_ingest(spark, source, spark.createDataFrame([(1, "A")], "district_id int, city string"), *to), [LISTING_PAGES]),
}


@pytest.mark.parametrize("name", STREAMS)
def test_a_batch_takes_all_files_that_came(spark, name):
    start, schemas = STREAMS[name]
    base = work_dir(spark, "stream-files-test")
    t = dt.datetime(2024, 3, 1)
    for i, schema in enumerate(schemas):
        for n in range(4):  # made-up rows, one in each file
            row = {"inquiry_id": n, "fetch_id": n, "listing_id": n, "visitor_id": 1, "new_price": 1.0} | dict.fromkeys(("ts", "fetched_at", "changed_at", "signed_at", "withdrawn_at"), t)
            table(spark, schema, [row]).coalesce(1).write.mode("append").parquet(f"{base}/src{i}")
    query = start(spark, *[f"{base}/src{i}" for i in range(len(schemas))], f"{base}/out", f"{base}/ckpt")
    query.awaitTermination()
    assert len([p for p in query.recentProgress if p["numInputRows"]]) == 1
