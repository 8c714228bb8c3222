"""Homes suggested to buyers, on made-up listings and inquiries."""

import datetime as dt
import random

from pyspark.sql import functions as F

from hearth.plans.suggestions import _by_price_range, _newest_afforded, homes_for_each_buyer
from hearth.schemas import DEALS, INQUIRIES, LISTING_PAGES, WITHDRAWALS
from test_valuation import table


def test_suggestions_match_brute_force(spark):
    rnd = random.Random(4)
    day = lambda n: dt.datetime(2024, 1, 1) + dt.timedelta(hours=6 * n)
    # Many homes share a moment and a price; some prices can't be read.
    homes = {i: (rnd.choice([1, 1, 1, 2, None]), rnd.choice(["63", "64", "64.5", "127.0", "0", "暂无", f"{rnd.randrange(1, 300)}"]), day(rnd.randrange(90))) for i in range(700)}
    pages = [{"fetch_id": i, "listing_id": i, "district_id": d, "total_price": p, "fetched_at": t} for i, (d, p, t) in homes.items()]
    sold, withdrawn = set(range(0, 700, 9)), set(range(0, 700, 11))
    budgets = {0: 64, 1: 63, 2: 1, 3: 2**63 - 1, 4: 299, 5: None, 6: 255}
    asks = [(v, h) for v in budgets for h in rnd.sample(range(700), 400 if v == 4 else 3)]  # visitor 4 knows most homes
    inquiries = [{"inquiry_id": i, "listing_id": h, "visitor_id": v, "ts": day(i), "props": f'{{"budget_wan": {budgets[v]}}}' if budgets[v] else "{}"} for i, (v, h) in enumerate(asks)]
    want = []
    for v, most in budgets.items():
        known = {h for u, h in asks if u == v}
        near = {homes[h][0] for h in known} - {None}
        price = lambda h: float(homes[h][1]) if homes[h][1] != "暂无" else 0
        fit = [h for h in homes if most and homes[h][0] in near and 0 < price(h) <= most and h not in known | sold | withdrawn]
        want += [(v, r + 1, h, most, price(h)) for r, h in enumerate(sorted(fit, key=lambda h: (homes[h][2], h), reverse=True)[:10])]
    got = homes_for_each_buyer(table(spark, INQUIRIES, inquiries * 2), table(spark, LISTING_PAGES, pages * 2), table(spark, DEALS, [{"deal_id": i, "listing_id": i} for i in sold]),
                               table(spark, WITHDRAWALS, [{"listing_id": i, "withdrawn_at": day(100)} for i in withdrawn]))
    assert sorted(tuple(r) for r in got.collect()) == sorted(want) and len(want) > 40


def test_buyers_with_one_budget_share_a_list(spark):
    # Made-up homes, one a day, at prices from 1 to 100.
    day = lambda i: dt.datetime(2024, 1, 1) + dt.timedelta(days=i)
    homes = spark.createDataFrame([(1, i, float(i * 37 % 100 + 1), day(i)) for i in range(100)], "district_id int, listing_id long, asking_wan double, first_seen timestamp_ntz")
    wishes = spark.createDataFrame([(v, 1, 63, v % 4) for v in range(50)], "visitor_id long, district_id int, budget_wan long, n_asked long")
    got = _newest_afforded(wishes, (F.col("budget_wan") + 1).alias("above"), _by_price_range(homes, F.lit(7)), 10).orderBy("place").collect()
    assert [r.listing_id for r in got] == [i for i in reversed(range(100)) if i * 37 % 100 + 1 <= 63][:13]
