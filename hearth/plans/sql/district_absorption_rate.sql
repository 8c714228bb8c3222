WITH pg AS (
  SELECT DISTINCT fetch_id, listing_id, fetched_at, district_id FROM listing_pages
), seen AS (
  SELECT listing_id, district_id, fetched_at AS last_seen,
         (SELECT min(p.fetched_at) FROM pg p WHERE p.listing_id = pg.listing_id) AS first_seen
  FROM pg QUALIFY row_number() OVER (PARTITION BY listing_id ORDER BY fetched_at DESC, fetch_id DESC) = 1
), ends AS (
  SELECT *, coalesce(
    (SELECT min(withdrawn_at) FROM withdrawals w WHERE w.listing_id = seen.listing_id AND withdrawn_at >= last_seen),
    (SELECT max(fetched_at) FROM pg)) AS unsold_until
  FROM seen
), stays AS (
  SELECT district_id, date_trunc('month', first_seen) AS from_month,
         date_trunc('month', coalesce((SELECT max(signed_at) FROM deals d WHERE d.listing_id = ends.listing_id), unsold_until)) AS to_month
  FROM ends
), months AS (
  SELECT unnest(generate_series(TIMESTAMP '2000-01-01', TIMESTAMP '2040-01-01', INTERVAL 1 MONTH)) AS month
), offered AS (
  SELECT district_id, month, count(*) AS n FROM stays JOIN months ON month BETWEEN from_month AND to_month GROUP BY ALL
), signed AS (
  SELECT district_id, date_trunc('month', signed_at) AS month, count(DISTINCT deal_id) AS n
  FROM deals JOIN seen USING (listing_id) GROUP BY ALL
)
SELECT coalesce(o.district_id, s.district_id) AS district_id, CAST(coalesce(o.month, s.month) AS DATE) AS month,
       coalesce(o.n, 0) AS n_on_market, coalesce(s.n, 0) AS n_deals, coalesce(s.n, 0) / o.n AS absorption_rate
FROM offered o FULL JOIN signed s ON o.district_id = s.district_id AND o.month = s.month
