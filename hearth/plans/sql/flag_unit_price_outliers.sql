WITH lp AS (
  SELECT listing_id, arg_max_null(district_id, (fetched_at, fetch_id)) AS district_id
  FROM listing_pages GROUP BY listing_id
), u AS (
  SELECT d.deal_id, lp.district_id, d.deal_price / d.area_sqm AS unit_price
  FROM deals d JOIN lp USING (listing_id) WHERE d.area_sqm > 0
), q AS (
  SELECT district_id, quantile_cont(unit_price, 0.25) AS q1, quantile_cont(unit_price, 0.75) AS q3
  FROM u WHERE district_id IS NOT NULL GROUP BY district_id
)
SELECT u.deal_id, u.district_id, u.unit_price, q.q1, q.q3,
       u.unit_price < q.q1 - 1.5 * (q.q3 - q.q1) OR u.unit_price > q.q3 + 1.5 * (q.q3 - q.q1) AS outlier
FROM u LEFT JOIN q ON q.district_id = u.district_id
