"""Visitors over periods and segments of homes, on made-up rows."""

import datetime as dt
import random

from hearth.plans import segments, visitors
from hearth.schemas import INQUIRIES, LISTING_PAGES
from test_valuation import table


def test_periods_from_daily_summaries(spark):
    rnd, start = random.Random(3), dt.datetime(2023, 12, 20, 23, 59)
    pages = table(spark, LISTING_PAGES, [{"fetch_id": i, "listing_id": i, "fetched_at": start, "district_id": i % 2} for i in range(10)])
    asked = [(rnd.randrange(12), rnd.randrange(300), start + dt.timedelta(days=rnd.choice([0, 1, 2, 9, 40, 41, 90]))) for _ in range(900)]
    inquiries = table(spark, INQUIRIES, [{"inquiry_id": i, "listing_id": l, "visitor_id": v, "ts": t} for i, (l, v, t) in enumerate(asked)] * 2)
    summaries = visitors.summarise_days(inquiries, pages).cache()
    periods = [1, 2, 3, 7, 10, 64, 91]
    got = {(r.district_id, r.day, r.period_days): r.visitors_approx for r in visitors.visitors_up_to_each_day(summaries, periods).collect()}
    placed = [(l % 2, v, t.date()) for l, v, t in asked if l < 10]  # the others have no page
    want = {(d, day, p): len({v for e, v, t in placed if e == d and 0 <= (day - t).days < p}) for d, _, day in placed for p in periods}
    assert got.keys() == want.keys() and all(abs(got[k] - n) <= max(1, n / 20) for k, n in want.items())
    between = {r.district_id: r.visitors_approx for r in visitors.visitors_between(summaries, "2023-12-21", "2023-12-29").collect()}
    exact = {d: len({v for e, v, t in placed if e == d and dt.date(2023, 12, 21) <= t <= dt.date(2023, 12, 29)}) for d in (0, 1)}
    assert all(abs(between[d] - n) <= max(1, n / 20) for d, n in exact.items())


def test_segments_follow_unit_price(spark):
    rnd, kinds = random.Random(1), [(50, 1), (50, 4), (50, 16), (200, 2), (200, 8), (200, 32)]  # area and unit price
    rows = []
    for i in range(300):
        area, unit = kinds[i % 6]
        area *= rnd.uniform(0.95, 1.05)
        rows.append({"fetch_id": i, "listing_id": i, "area": f" {area:.2f}", "total_price": f"{area * unit:.1f}"})
    rows += [{"fetch_id": 900, "listing_id": 900, "area": "0", "total_price": "5"}, {"fetch_id": 901, "listing_id": 901, "area": "90", "total_price": "N/A"}]
    got = {r.listing_id: r.segment for r in segments.home_segments(table(spark, LISTING_PAGES, rows)).collect()}
    rank = {kind: i + 1 for i, kind in enumerate(sorted(kinds, key=lambda k: k[1]))}
    assert got == {i: rank[kinds[i % 6]] for i in range(300)}
    same = table(spark, LISTING_PAGES, [r | {"area": "50", "total_price": "100"} for r in rows[:4]])
    assert {r.segment for r in segments.home_segments(same).collect()} == {1}
    assert segments.home_segments(same.where("false")).count() == 0
