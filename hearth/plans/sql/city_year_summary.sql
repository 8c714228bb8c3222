WITH lp AS (
  SELECT listing_id, arg_max_null(district_id, (fetched_at, fetch_id)) AS district_id
  FROM listing_pages GROUP BY listing_id
), ld AS (
  SELECT d.*, ds.city, CAST(year(d.signed_at) AS INTEGER) AS deal_year
  FROM deals d JOIN lp USING (listing_id) LEFT JOIN districts ds ON ds.district_id = lp.district_id
)
SELECT city, deal_year,
       CAST(CASE grouping(city, deal_year) WHEN 0 THEN 0 WHEN 1 THEN 1 ELSE 2 END AS INTEGER) AS level,
       count(*) AS n_deals, count(DISTINCT listing_id) AS n_listings, count(DISTINCT agent_id) AS n_agents,
       CAST(sum(CAST(deal_price AS DECIMAL(18, 2))) AS DOUBLE) AS volume_wan
FROM ld GROUP BY ROLLUP (city, deal_year)
