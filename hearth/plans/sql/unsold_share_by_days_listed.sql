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
), sold AS (
  SELECT listing_id, min(signed_at) AS sold_at FROM deals GROUP BY 1
), spans AS (
  SELECT city, sold_at IS NOT NULL AS is_sold,
         CAST(floor(epoch_us(coalesce(sold_at, unsold_until) - first_seen) / 86400000000) AS INTEGER) AS days
  FROM ends JOIN districts USING (district_id) LEFT JOIN sold USING (listing_id)
  WHERE sold_at IS NULL OR sold_at >= first_seen
), days AS (
  SELECT city, days, count(*) AS n_sold,
         (SELECT count(*) FROM spans a WHERE a.city = s.city AND a.days >= s.days) AS n_at_risk
  FROM spans s WHERE is_sold GROUP BY city, days
)
SELECT city, days, n_at_risk, n_sold,
       (SELECT product(1 - b.n_sold / b.n_at_risk) FROM days b WHERE b.city = days.city AND b.days <= days.days) AS share_unsold
FROM days
