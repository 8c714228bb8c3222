WITH lp AS (
  SELECT listing_id, arg_max_null(district_id, (fetched_at, fetch_id)) AS district_id
  FROM listing_pages GROUP BY listing_id
), m AS (
  SELECT d.deal_price, d.area_sqm, CASE WHEN d.area_sqm > 0 THEN d.deal_price / d.area_sqm END AS unit_price, ds.city
  FROM deals d JOIN lp USING (listing_id) LEFT JOIN districts ds ON ds.district_id = lp.district_id
), long AS (
  SELECT city, measure, value FROM m
  UNPIVOT INCLUDE NULLS (value FOR measure IN (deal_price, area_sqm, unit_price))
)
SELECT city, measure, count(value) AS n, avg(value) AS mean, stddev_samp(value) AS stddev,
       min(value) + 0.0 AS min, quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.5) AS median,
       quantile_cont(value, 0.75) AS q3, max(value) AS max
FROM long GROUP BY city, measure
