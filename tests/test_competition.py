"""Similar sets, peaks of supply and chains of relistings on made-up rows."""

import datetime as dt
import random

import pytest

from hearth.operators.similar_sets import similar_sets
from hearth.plans import competition
from hearth.schemas import DEALS, LISTING_PAGES, WITHDRAWALS
from test_valuation import table


@pytest.mark.parametrize("least,shared", [((1, 5), 2), ((1, 2), 1), ((4, 5), 3)])
def test_similar_sets_match_brute_force(spark, least, shared):
    rnd = random.Random(shared)
    # Members 0 and 1 are in most sets, and some sets hold nothing else.
    sets = {k: {rnd.randrange(40) for _ in range(rnd.randrange(9))} | ({0, 1} if rnd.random() < 0.7 else set()) for k in range(80)}
    rows = [(k, m) for k, s in sets.items() for m in s] * 2 + [(None, 1), (5, None)]
    want = {}
    for a in sets:
        for b in sets:
            n, union = len(sets[a] & sets[b]), len(sets[a] | sets[b])
            if a < b and n >= shared and n * least[1] >= union * least[0]:
                want[a, b] = (n, n / union)
    got = similar_sets(spark.createDataFrame(rows, "k long, m long"), "k", "m", least, shared).collect()
    assert {(r.a, r.b): (r.n_shared, r.similarity) for r in got} == want and want


def test_a_home_leaving_still_competes_at_that_moment(spark):
    t = [dt.datetime(2024, 1, 1) + dt.timedelta(hours=9 * h) for h in range(9)]
    pages = [{"fetch_id": i, "listing_id": i, "district_id": 1, "fetched_at": t[a]} for i, a in enumerate([0, 1, 3, 3, 8])]
    deals = [{"deal_id": i, "listing_id": i, "signed_at": t[b]} for i, b in enumerate([3, 2, 5, 6, 7])]  # the last one was sold before it was seen
    got = competition.peak_competing_listings(table(spark, LISTING_PAGES, pages * 2), table(spark, DEALS, deals), table(spark, WITHDRAWALS, []))
    assert [tuple(r) for r in got.collect()] == [(1, 4, 3, t[3], t[3])]


def test_long_chains_of_relistings(spark):
    day = lambda n: dt.datetime(2020, 1, 1) + dt.timedelta(days=n)
    home = {"district_id": 1, "layout": "2室1厅", "floor_info": "高楼层 (共9层)", "title": "Garden Court 2室"}
    pages = [home | {"fetch_id": i, "listing_id": i, "fetched_at": day(i), "area": f"{80 + i % 2}"} for i in range(21)]
    pages += [home | {"fetch_id": 50, "listing_id": 50, "fetched_at": day(20), "area": "82.01"},  # too large for 81, and 80 is further still
              home | {"fetch_id": 51, "listing_id": 51, "fetched_at": day(30), "area": None}]
    got = {r.listing_id: (r.previous_id, r.home_id, r.listing_no) for r in competition.same_home_relisted(table(spark, LISTING_PAGES, pages * 2)).collect()}
    assert got == {i: (i - 1 if i else None, 0, i + 1) for i in range(21)} | {50: (None, 50, 1), 51: (None, 51, 1)}
