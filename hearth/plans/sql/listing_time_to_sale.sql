WITH seen AS (
  SELECT listing_id, arg_max_null(district_id, (fetched_at, fetch_id)) AS district_id, min(fetched_at) AS first_seen
  FROM listing_pages GROUP BY listing_id
), sold AS (
  SELECT listing_id, min(signed_at) AS first_deal_at FROM deals GROUP BY listing_id
), spans AS (
  SELECT district_id, CAST(date_trunc('month', first_deal_at) AS DATE) AS month,
         CAST(date_diff('day', CAST(first_seen AS DATE), CAST(first_deal_at AS DATE)) AS INTEGER) AS days
  FROM seen JOIN sold USING (listing_id)
)
SELECT district_id, month, count(*) AS n_sold, avg(days) AS mean_days,
       CAST(quantile_cont(days, 0.25) AS DOUBLE) AS q1_days, CAST(quantile_cont(days, 0.5) AS DOUBLE) AS median_days,
       CAST(quantile_cont(days, 0.75) AS DOUBLE) AS q3_days
FROM spans WHERE days >= 0 GROUP BY district_id, month
