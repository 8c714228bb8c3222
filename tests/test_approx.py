"""Approximate jobs stay within their stated error against brute force."""

import duckdb
import pytest

from hearth import jobs


def _con(root):
    con = duckdb.connect()
    for t in ["listing_pages", "deals", "inquiries", "districts"]:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    return con


@pytest.fixture(params=["sf0.01", "odd"])
def root(request, data_root):
    import os

    path = os.path.join(data_root, request.param)
    if not os.path.isdir(path):
        pytest.skip("missing tables")
    return path


def test_distinct_visitors(spark, root):
    got = {r.listing_id: (r.n_inquiries, r.visitors_approx)
           for r in jobs.approx_distinct_visitors_per_listing(spark, root).collect()}
    exact = _con(root).sql(
        "SELECT listing_id, count(DISTINCT inquiry_id), count(DISTINCT visitor_id) FROM inquiries GROUP BY 1"
    ).fetchall()
    assert len(got) == len(exact)
    for lid, n_inq, n_vis in exact:
        gi, gv = got[lid]
        assert gi == n_inq
        if n_vis <= 50:
            assert gv == n_vis
        else:
            assert abs(gv - n_vis) <= 0.05 * n_vis


def test_profile_approx(spark, root):
    exact = {r.column_name: r for r in jobs.profile_listing_pages(spark, root).collect()}
    for r in jobs.profile_listing_pages_approx(spark, root).collect():
        e = exact[r.column_name]
        assert (r.n_rows, r.n_nulls) == (e.n_rows, e.n_nulls)
        if e.n_distinct < 100:
            assert r.n_distinct_approx == e.n_distinct
        else:
            assert abs(r.n_distinct_approx - e.n_distinct) <= 0.05 * e.n_distinct


def _rank_ok(values, v, q):
    """v is one of the values and its rank lies within 1% of n from q * n."""
    values = sorted(values)
    n = len(values)
    if v not in values:
        return False
    lo = sum(1 for x in values if x < v)
    hi = sum(1 for x in values if x <= v)
    target = q * n
    return lo - 0.01 * n <= target <= hi + 0.01 * n


def test_median_unit_ask(spark, root):
    rows = _con(root).sql(r"""
        WITH f AS (SELECT DISTINCT ON (fetch_id) * FROM listing_pages),
        t AS (SELECT district_id, CAST(date_trunc('month', fetched_at) AS DATE) AS month,
                     regexp_replace(total_price, '^\s+|\s+$', '', 'g') AS p, regexp_replace(area, '^\s+|\s+$', '', 'g') AS a FROM f),
        u AS (SELECT district_id, month,
                     CASE WHEN regexp_full_match(p, '([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN CAST(p AS DOUBLE) END AS p,
                     CASE WHEN regexp_full_match(a, '([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN CAST(a AS DOUBLE) END AS a FROM t)
        SELECT district_id, month, list(p / a) FROM u WHERE a > 0 AND p IS NOT NULL GROUP BY 1, 2""").fetchall()
    exact = {(d, m): v for d, m, v in rows}
    got = jobs.approx_median_unit_ask_by_district(spark, root).collect()
    assert len(got) == len(exact)
    for r in got:
        vals = exact[(r.district_id, r.month)]
        assert r.n == len(vals)
        assert _rank_ok(vals, r.median_approx, 0.5)


def test_describe_approx(spark, root):
    exact = {(r.city, r.measure): r for r in jobs.describe_deal_prices_by_city(spark, root).collect()}
    got = jobs.describe_deal_prices_approx(spark, root).collect()
    assert len(got) == len(exact)
    for r in got:
        e = exact[(r.city, r.measure)]
        assert (r.n, r.min, r.max) == (e.n, e.min, e.max)
        assert r.mean == pytest.approx(e.mean, nan_ok=True) or r.mean is None


def test_outliers_approx(spark, root):
    exact = {r.deal_id: r for r in jobs.flag_unit_price_outliers(spark, root).collect()}
    got = jobs.flag_unit_price_outliers_approx(spark, root).collect()
    assert len(got) == len(exact)
    by_district = {}
    for r in exact.values():
        by_district.setdefault(r.district_id, []).append(r.unit_price)
    for r in got:
        vals = by_district[r.district_id]
        assert _rank_ok(vals, r.q1, 0.25) and _rank_ok(vals, r.q3, 0.75)
        assert r.outlier == ((r.unit_price < r.q1 - 1.5 * (r.q3 - r.q1)) or (r.unit_price > r.q3 + 1.5 * (r.q3 - r.q1)))
