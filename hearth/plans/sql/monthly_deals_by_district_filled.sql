WITH lp AS (
  SELECT listing_id, arg_max_null(district_id, (fetched_at, fetch_id)) AS district_id
  FROM listing_pages GROUP BY listing_id
), c AS (
  SELECT lp.district_id, CAST(date_trunc('month', d.signed_at) AS DATE) AS month, count(*) AS n_deals,
         CAST(sum(CAST(d.deal_price AS DECIMAL(18, 2))) AS DOUBLE) AS volume_wan
  FROM deals d JOIN lp USING (listing_id) GROUP BY 1, 2
), span AS (
  SELECT district_id, min(month) AS lo, max(month) AS hi FROM c GROUP BY district_id
), cal AS (
  SELECT district_id, CAST(unnest(generate_series(lo, hi, INTERVAL 1 MONTH)) AS DATE) AS month FROM span
)
SELECT cal.district_id, cal.month, coalesce(c.n_deals, 0) AS n_deals, coalesce(c.volume_wan, 0.0) AS volume_wan
FROM cal LEFT JOIN c ON c.district_id IS NOT DISTINCT FROM cal.district_id AND c.month = cal.month
