"""Tables kept current by streams: any order of arrival, late corrections and restarts; all rows are made up."""

import datetime as dt
import random

import pytest

from hearth.schemas import DEALS, INQUIRIES, LISTING_PAGES, PRICE_CHANGES, WITHDRAWALS
from hearth.session import work_dir
from hearth.sources.bucketed import BucketedTable
from hearth.streaming import jobs as S
from test_valuation import table

START = dt.datetime(2024, 1, 1)
SCHEMA = "listing_id long, x int"


def rows(t, only=None):
    return {r.listing_id: r.x for r in t.rows(only).collect()}


def test_only_touched_buckets_are_replaced(spark):
    path = work_dir(spark, "bucketed-test")
    t = BucketedTable(spark, path, SCHEMA, buckets=4)
    df = lambda *r: spark.createDataFrame(r, SCHEMA)
    assert rows(t) == {}
    first = df(*[(i, 0) for i in range(20)], (None, 9))
    t.replace(first, t.buckets_of(first))
    part = t.buckets_of(df((3, 0)))
    assert len(part) == 1 and 3 in rows(t, part) and len(rows(t, part)) < 20
    t.replace(df((3, 1)), part)
    gone = set(rows(t)) ^ {None, *range(20)}
    assert rows(t)[3] == 1 and gone and not gone & set(rows(t))
    t.replace(df(), part)
    assert 3 not in rows(t) and rows(BucketedTable(spark, path, SCHEMA, buckets=4)) == rows(t)
    t.replace(df(), range(4))
    assert rows(t) == {}


def test_a_failed_change_leaves_the_table_alone(spark, monkeypatch):
    t = BucketedTable(spark, work_dir(spark, "bucketed-test"), SCHEMA)
    one = spark.createDataFrame([(1, 1)], SCHEMA)
    t.replace(one, t.buckets_of(one))
    make = spark.createDataFrame

    def fail(data, schema):
        if data and len(data[0]) == 3:  # the index, written last
            raise OSError("lost")
        return make(data, schema)

    monkeypatch.setattr(spark, "createDataFrame", fail)
    with pytest.raises(OSError):
        t.replace(one.selectExpr("listing_id", "2 as x"), t.buckets_of(one))
    assert rows(t) == {1: 1}
    monkeypatch.undo()
    t.replace(one.selectExpr("listing_id", "2 as x"), t.buckets_of(one))
    assert rows(t) == {1: 2}


def deliver(spark, schema, found, folder, rnd, parts):
    """The rows in ``parts`` deliveries, in any order and some of them twice."""
    found = found + rnd.sample(found, len(found) // 5)
    rnd.shuffle(found)
    for i in range(parts):
        yield lambda i=i: table(spark, schema, found[i::parts]).coalesce(1).write.mode("append").parquet(folder)


@pytest.mark.parametrize("seed", [1, 2])
def test_price_drops_in_any_order(spark, seed):
    rnd, base = random.Random(seed), work_dir(spark, "price-drop-test")
    hour = lambda: START + dt.timedelta(hours=rnd.randrange(200))
    changes = [{"listing_id": rnd.randrange(6), "changed_at": hour(), "new_price": float(rnd.randrange(5, 12)), "source": "agent", "recorded_at": hour()} for _ in range(30)]
    changes += [c | {"new_price": 1.0 + i % 20, "source": "system", "recorded_at": START + dt.timedelta(days=30)} for i, c in enumerate(changes[::3])]  # corrections
    inquiries = [{"inquiry_id": i, "listing_id": rnd.randrange(6), "visitor_id": rnd.randrange(4), "ts": hour()} for i in range(40)]
    events = {}
    for c in sorted(changes, key=lambda c: (c["recorded_at"], c["new_price"])):
        events[c["listing_id"], c["changed_at"]] = c["new_price"]
    want, last = set(), {}
    for (listing, at), price in sorted(events.items()):
        before, last[listing] = last.get(listing), price
        asked = [i for i in inquiries if i["listing_id"] == listing and i["ts"] < at]
        if before is not None and price < before:
            want |= {(v, listing, at, before, price, max(i["ts"] for i in asked if i["visitor_id"] == v)) for v in {i["visitor_id"] for i in asked}}
    for parts in zip(deliver(spark, PRICE_CHANGES, changes, f"{base}/c", rnd, 3), deliver(spark, INQUIRIES, inquiries, f"{base}/i", rnd, 3)):
        for part in parts:
            part()
        S.start_price_drop_alerts(spark, f"{base}/c", f"{base}/i", f"{base}/out", f"{base}/ckpt").awaitTermination()  # a restart each time
    got = [tuple(r) for r in S.read_price_drop_alerts(spark, f"{base}/out").collect()]
    assert len(got) == len(set(got)) and set(got) == want and want


def test_silences_in_any_order(spark):
    rnd, base, fortnight = random.Random(4), work_dir(spark, "silence-test"), dt.timedelta(days=14)
    day = lambda: START + dt.timedelta(days=rnd.randrange(100))
    pages = [{"fetch_id": i, "listing_id": rnd.randrange(12), "fetched_at": day()} for i in range(70)]
    deals = [{"deal_id": i, "listing_id": i, "signed_at": day()} for i in range(3)]
    notices = [{"listing_id": rnd.randrange(3, 12), "withdrawn_at": day()} for i in range(9)]
    clock, want = max(p["fetched_at"] for p in pages), set()
    for listing in range(12):
        seen = sorted({p["fetched_at"] for p in pages if p["listing_id"] == listing})
        for at, back in zip(seen, [*seen[1:], None]):
            due = at + fortnight
            closed = any(d["listing_id"] == listing and d["signed_at"] <= due for d in deals) or any(
                n["listing_id"] == listing and at <= n["withdrawn_at"] <= due for n in notices)
            if due <= clock and (back is None or back > due) and not closed:
                want.add((listing, at, due, back))
    folders = [f"{base}/{name}" for name in ("pages", "deals", "notices")]
    for parts in zip(*[deliver(spark, s, r, f, rnd, 2) for s, r, f in zip((LISTING_PAGES, DEALS, WITHDRAWALS), (pages, deals, notices), folders)]):
        for part in parts:
            part()
        S.start_silent_listing_alerts(spark, *folders, f"{base}/out", f"{base}/ckpt").awaitTermination()
    got = [tuple(r) for r in S.read_silent_listing_alerts(spark, f"{base}/out").collect()]
    assert len(got) == len(set(got)) and set(got) == want and want
