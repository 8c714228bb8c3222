"""Operators on small hand-made rows, checked against brute force in Python."""

import datetime as dt
import random

from pyspark.sql import functions as F

from hearth.operators.histogram import histogram
from hearth.operators.joins import interval_lookup
from hearth.operators.latest import latest_per_key
from hearth.operators.reshape import pivot_counts, summary_cube
from hearth.operators.series import fill_calendar, rolling


def _ts(day, minute=0):
    return dt.datetime(2023, 1, 1) + dt.timedelta(days=day, minutes=minute)


def test_interval_lookup_matches_brute_force(spark):
    rnd = random.Random(7)
    starts = {}
    for key in range(6):
        days = sorted(rnd.sample(range(0, 400), 5))
        starts[key] = [_ts(d) for d in days]
    intervals = []
    for key, ss in starts.items():
        for i, s in enumerate(ss):
            intervals.append((key, s, ss[i + 1] if i + 1 < len(ss) else None, float(i)))
    # A probe exactly on a boundary, one before any interval, one far after the last.
    probes = [(i, rnd.randrange(6), _ts(rnd.randrange(-20, 500), rnd.randrange(1440))) for i in range(400)]
    probes += [(1000, 0, starts[0][1]), (1001, 1, _ts(-30)), (1002, 2, _ts(900))]
    p = spark.createDataFrame(probes, "pid int, k int, t timestamp_ntz")
    iv = spark.createDataFrame(intervals, "k int, s timestamp_ntz, e timestamp_ntz, v double")
    got = {r.pid: r.v for r in interval_lookup(p, iv, "k", "t", "s", "e", how="left").collect()}
    for pid, k, t in probes:
        want = None
        for kk, s, e, v in intervals:
            if kk == k and s <= t and (e is None or t < e):
                want = v
        assert got[pid] == want, (pid, k, t)
    inner = interval_lookup(p, iv, "k", "t", "s", "e", how="inner").count()
    assert inner == sum(1 for v in got.values() if v is not None)


def test_latest_per_key_breaks_ties_by_second_column(spark):
    rows = [(1, _ts(1), 10, "a"), (1, _ts(2), 5, "b"), (1, _ts(2), 7, "c"), (2, _ts(0), 1, None)]
    df = spark.createDataFrame(rows, "k int, t timestamp_ntz, id int, v string")
    got = {r.k: r.v for r in latest_per_key(df, ["k"], ["t", "id"], ["v"]).collect()}
    assert got == {1: "c", 2: None}


def test_histogram_edges(spark):
    values = [(-0.1,), (0.0,), (0.49,), (0.5,), (15.99,), (16.0,), (100.0,), (None,)]
    df = spark.createDataFrame(values, "x double")
    got = {r.bin: (r.bin_lo, r.bin_hi, r.n) for r in histogram(df, "x", 0.0, 16.0, 32).collect()}
    assert len(got) == 34
    assert got[0] == (None, 0.0, 1)
    assert got[1] == (0.0, 0.5, 2)
    assert got[2] == (0.5, 1.0, 1)
    assert got[32] == (15.5, 16.0, 1)
    assert got[33] == (16.0, None, 2)
    assert sum(v[2] for v in got.values()) == 7


def test_fill_calendar_and_rolling(spark):
    rows = [("a", dt.date(2024, 2, 27), 2), ("a", dt.date(2024, 3, 1), 4), ("b", dt.date(2023, 12, 31), 1),
            ("b", dt.date(2024, 1, 1), 3)]
    df = spark.createDataFrame(rows, "k string, day date, n bigint")
    filled = fill_calendar(df, ["k"], "day", "day", zero=["n"])
    got = sorted((r.k, r.day, r.n) for r in filled.collect())
    assert [g for g in got if g[0] == "a"] == [
        ("a", dt.date(2024, 2, 27), 2), ("a", dt.date(2024, 2, 28), 0), ("a", dt.date(2024, 2, 29), 0),
        ("a", dt.date(2024, 3, 1), 4)]
    roll = {(r.k, r.day): r for r in rolling(filled, ["k"], "day", "n", 7).collect()}
    last = roll[("a", dt.date(2024, 3, 1))]
    assert (last.avg7, last.running_total, last.change) == (1.5, 6, 4)
    assert roll[("a", dt.date(2024, 2, 27))].change is None


def test_pivot_counts_and_cube_keep_null_groups_apart(spark):
    rows = [("x", "cash"), ("x", None), ("y", "cash"), ("y", "other"), ("y", "cash")]
    df = spark.createDataFrame(rows, "city string, pay string")
    piv = {r.city: r for r in pivot_counts(df, ["city"], "pay", {"cash": "cash", "mortgage": "mortgage"},
                                           other="other", total="total").collect()}
    assert (piv["x"].cash, piv["x"].mortgage, piv["x"].other, piv["x"].total) == (1, None, 1, 2)
    assert (piv["y"].cash, piv["y"].other, piv["y"].total) == (2, 1, 3)
    cube = summary_cube(df, ["pay"], [F.count("*").alias("n")], kind="cube", level="lvl").collect()
    assert sorted((r.pay or "", r.lvl, r.n) for r in cube) == [("", 0, 1), ("", 1, 5), ("cash", 0, 3), ("other", 0, 1)]


def test_rolling_refuses_a_single_global_window(spark):
    import pytest

    df = spark.createDataFrame([(dt.date(2024, 1, 1), 1)], "day date, n bigint")
    with pytest.raises(ValueError):
        rolling(df, [], "day", "n", 7)
