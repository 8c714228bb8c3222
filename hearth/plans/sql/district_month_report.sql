WITH lp AS (
  SELECT listing_id, arg_max_null(district_id, (fetched_at, fetch_id)) AS district_id
  FROM listing_pages GROUP BY listing_id
), ld AS (
  SELECT d.*, lp.district_id, CAST(date_trunc('month', d.signed_at) AS DATE) AS month
  FROM deals d JOIN lp USING (listing_id)
)
SELECT ld.district_id, ds.city, ds.district_name, ld.month,
       count(*) AS n_deals,
       CAST(sum(CAST(deal_price AS DECIMAL(18, 2))) AS DOUBLE) AS volume_wan,
       quantile_cont(CASE WHEN area_sqm > 0 THEN deal_price / area_sqm END, 0.5) AS median_unit_price,
       CAST(quantile_cont(days_on_market, 0.5) AS DOUBLE) AS median_dom
FROM ld LEFT JOIN districts ds ON ds.district_id = ld.district_id
GROUP BY ld.district_id, ds.city, ds.district_name, ld.month
