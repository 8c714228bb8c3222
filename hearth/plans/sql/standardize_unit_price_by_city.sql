WITH lp AS (
  SELECT listing_id, arg_max_null(district_id, (fetched_at, fetch_id)) AS district_id
  FROM listing_pages GROUP BY listing_id
), u AS (
  SELECT d.deal_id, ds.city, d.deal_price / d.area_sqm AS unit_price
  FROM deals d JOIN lp USING (listing_id) LEFT JOIN districts ds ON ds.district_id = lp.district_id
  WHERE d.area_sqm > 0
), s AS (
  SELECT city, avg(unit_price) AS mu, stddev_samp(unit_price) AS sd, min(unit_price) AS lo, max(unit_price) AS hi
  FROM u WHERE city IS NOT NULL GROUP BY city
)
SELECT u.deal_id, u.city, u.unit_price,
       CASE WHEN s.sd <> 0 THEN (u.unit_price - s.mu) / s.sd END AS z,
       CASE WHEN s.hi <> s.lo THEN (u.unit_price - s.lo) / (s.hi - s.lo) END AS minmax
FROM u LEFT JOIN s ON s.city = u.city
