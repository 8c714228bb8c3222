"""Comparable sales, the price index, trend stretches and estimates against brute force on made-up deals."""

import datetime as dt
import itertools
import math
import random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from hearth.operators.nearest import join_nearest
from hearth.plans import estimates, valuation
from hearth.schemas import DEALS, DISTRICTS, LISTING_PAGES


def table(spark, schema, rows):
    return spark.createDataFrame([tuple(r.get(f.name) for f in schema.fields) for r in rows], schema)


@pytest.mark.parametrize("step", [1, 0.01, 0.004])  # no distance lies halfway between two hundredths
def test_nearest_matches_brute_force(spark, step):
    rnd = random.Random(1)
    number = lambda: round(50.0 + step * rnd.randrange(int(2 / step)), 3)
    left = [(i, rnd.choice("ab"), number()) for i in range(60)] + [(90, "a", None), (91, None, 51.0), (92, "z", 51.0), (93, "a", 900.0), (94, "a", float("nan"))]
    right = [(i, rnd.choice("ab"), number(), rnd.randrange(4)) for i in range(300)] + [(900, "a", None, 0), (901, None, 51.0, 0)]
    want = []
    for i, k, x in left:
        near = sorted((round(abs(x - y), 2), -t, j) for j, q, y, t in right if q == k and None not in (x, y, k) and not math.isnan(x))
        want += [(i, rank + 1, j, gap) for rank, (gap, _, j) in enumerate(near[:3])]
    got = join_nearest(spark.createDataFrame(left, "id long, k string, x double"), spark.createDataFrame(right, "other long, k string, y double, t int"),
                       ["k"], "x", "y", 3, [F.desc("t"), F.asc("other")])
    assert sorted(tuple(r) for r in got.select("id", "rank", "other", "gap").collect()) == sorted(want)


def market(spark, sales):
    """Deals, pages and districts for ``(district, month number, area, price)``; city A has districts 1-5, B the others."""
    when = lambda m: dt.datetime(2023 + m // 12, m % 12 + 1, 5)
    deals = [{"deal_id": i, "listing_id": i, "signed_at": when(m), "area_sqm": area, "deal_price": price} for i, (_, m, area, price) in enumerate(sales)]
    pages = [{"fetch_id": i, "listing_id": i, "fetched_at": when(0), "district_id": d, "area": f" {a} ", "layout": "2室1厅"} for i, (d, _, a, _) in enumerate(sales)]
    districts = [{"district_id": d, "city": "A" if d < 6 else "B", "zone": "core"} for d in range(10)]
    return table(spark, DEALS, deals), table(spark, LISTING_PAGES, pages), table(spark, DISTRICTS, districts)


def dense_index(sales):
    """The index of one city by a dense solver; None where the difference isn't in the span of the deals."""
    months, districts = sorted({s[1] for s in sales}), sorted({s[0] for s in sales})
    x = np.array([[1, math.log(a)] + [d == e for e in districts] + [m == e for e in months] for d, m, a, _ in sales], float)
    y = np.array([math.log((p / 10000 if p >= 100000 else p) / a) for _, _, a, p in sales])
    inverse, out = np.linalg.pinv(x, rcond=1e-10), {}
    for k, month in enumerate(months):
        c = np.zeros(x.shape[1])
        c[2 + len(districts) + k] += 1
        c[2 + len(districts)] -= 1
        out[month] = 100 * math.exp(c @ inverse @ y) if np.abs(c @ inverse @ x - c).max() < 1e-6 else None
    return out


@pytest.mark.parametrize("seed", range(6))
def test_index_matches_a_dense_solver(spark, seed):
    rnd = random.Random(seed)
    areas = [80.0] if seed == 1 else [60.0, 75.5, 88.0, 120.0]
    # Few deals leave months that no chain of districts links to the first one.
    sales = [(rnd.randrange(10), rnd.randrange(14), rnd.choice(areas), rnd.uniform(100, 900)) for _ in range([8, 20, 12, 30, 200, 5][seed])]
    sales += [(2, 3, 80.0, 3_000_000.0)]
    got = {(r.city, r.month.year * 12 + r.month.month - 1 - 2023 * 12): (r.n_deals, r.price_index)
           for r in valuation.quality_adjusted_price_index(*market(spark, sales)).collect()}
    want = {}
    for city in "AB":
        own = [s for s in sales if (s[0] < 6) == (city == "A")]
        want |= {(city, m): (sum(s[1] == m for s in own), v) for m, v in (dense_index(own) if own else {}).items()}
    assert got.keys() == want.keys()
    for key, (n, value) in want.items():
        assert got[key][0] == n and got[key][1] == (value if value is None else pytest.approx(value, rel=1e-7)), key


def test_index_ignores_unusable_deals(spark):
    sales = [(1, 0, 80.0, 200.0), (1, 1, 80.0, 220.0), (1, 2, None, 100.0), (1, 3, 0.0, 100.0), (1, 4, 80.0, -5.0), (99, 5, 80.0, 100.0), (1, 6, float("nan"), 1.0)]
    got = valuation.quality_adjusted_price_index(*market(spark, sales)).orderBy("month").collect()
    assert [r.price_index for r in got] == [100, pytest.approx(110)]
    assert valuation.quality_adjusted_price_index(*market(spark, [])).count() == 0


def squares(points):
    t, y = np.array(points, float).T
    if len(set(t)) == 1:
        return ((y - y.mean()) ** 2).sum()
    return ((y - np.polyval(np.polyfit(t, y, 1), t)) ** 2).sum()


@pytest.mark.parametrize("seed", range(5))
def test_stretches_match_all_splits(spark, seed):
    rnd = random.Random(seed)
    level = lambda m: [0.0, 0.2 * m, 2.0 if m > 4 else 0.0, rnd.gauss(0, 1.2), 5.0 * (m in (3, 4))][seed]
    sales = [(1, m, 100.0, 100 * math.exp(level(m) + rnd.gauss(0, 0.05))) for m in [0, 1, 2, 4, 5, 7, 8, 9] for _ in range(rnd.randint(1, 4))]
    months, best = sorted({s[1] for s in sales}), None
    for cuts in itertools.chain.from_iterable(itertools.combinations(range(1, len(months)), n) for n in range(len(months))):
        parts = [months[a:b] for a, b in zip([0, *cuts], [*cuts, len(months)])]
        cost = len(parts) + sum(squares([(m, math.log(p / a)) for _, m, a, p in sales if m in part]) for part in parts)
        if best is None or cost < best[0] - 1e-9:
            best = (cost, parts)
    deals, pages, _ = market(spark, sales)
    got = valuation.price_trend_breaks(deals, pages).orderBy("from_month").collect()
    number = lambda d: d.year * 12 + d.month - 1 - 2023 * 12
    assert [(number(r.from_month), number(r.to_month)) for r in got] == [(p[0], p[-1]) for p in best[1]]
    assert all((r.monthly_factor is None) == (r.from_month == r.to_month) for r in got) and sum(r.n_deals for r in got) == len(sales)
    if seed == 1:
        assert len(got) == 1 and got[0].monthly_factor == pytest.approx(math.exp(0.2), rel=0.02)


def test_estimates_follow_area_and_district_not_asking_prices(spark):
    rnd = random.Random(2)
    sales = [(d, m, a, a * (3 + d) * math.exp(rnd.gauss(0, 0.02))) for d in range(4) for m in range(12) for a in (50.0, 70.0, 110.0)]
    deals, pages, districts = market(spark, sales)
    asked = pages.withColumn("total_price", F.when(F.col("listing_id") % 2 == 0, "1").otherwise("N/A"))
    homes = {9000: (2, "100"), 9001: (77, "80"), 9002: (2, "no"), 9003: (2, None)}  # no deal was in district 77
    new = table(spark, LISTING_PAGES, [{"fetch_id": i, "listing_id": i, "fetched_at": dt.datetime(2024, 9, 1), "district_id": d, "area": a} for i, (d, a) in homes.items()])
    got = {r.listing_id: r for r in estimates.estimate_listing_values(asked.union(new), deals, districts).collect()}
    assert all(abs(got[i].value_wan / s[3] - 1) < 0.15 for i, s in enumerate(sales))
    assert 450 < got[9000].value_wan < 550 and got[9001].value_wan > 0 and got[9002].value_wan is got[9003].value_wan is None
    assert got[0].ask_gap == pytest.approx(1 / got[0].value_wan - 1) and got[1].asking_wan is None
    none = estimates.estimate_listing_values(new, deals.where("false"), districts).collect()
    assert len(none) == 4 and all(r.value_wan is None for r in none)
