WITH lp AS (
  SELECT listing_id, arg_max_null(district_id, (fetched_at, fetch_id)) AS district_id
  FROM listing_pages GROUP BY listing_id
), m AS (
  SELECT ds.city, d.deal_price, d.area_sqm, CASE WHEN d.area_sqm > 0 THEN d.deal_price / d.area_sqm END AS unit_price,
         CAST(d.days_on_market AS DOUBLE) AS days_on_market
  FROM deals d JOIN lp USING (listing_id) LEFT JOIN districts ds ON ds.district_id = lp.district_id
), pairs AS (
  SELECT city, 'area_sqm' AS x, 'days_on_market' AS y, area_sqm AS a, days_on_market AS b FROM m
  UNION ALL SELECT city, 'area_sqm', 'deal_price', area_sqm, deal_price FROM m
  UNION ALL SELECT city, 'area_sqm', 'unit_price', area_sqm, unit_price FROM m
  UNION ALL SELECT city, 'days_on_market', 'deal_price', days_on_market, deal_price FROM m
  UNION ALL SELECT city, 'days_on_market', 'unit_price', days_on_market, unit_price FROM m
  UNION ALL SELECT city, 'deal_price', 'unit_price', deal_price, unit_price FROM m
), r AS (
  SELECT city, x, y, count(*) FILTER (WHERE a IS NOT NULL AND b IS NOT NULL) AS n, corr(b, a) AS r
  FROM pairs GROUP BY city, x, y
)
SELECT city, x, y, n, CASE WHEN n >= 2 AND NOT isnan(r) THEN r END AS r FROM r
