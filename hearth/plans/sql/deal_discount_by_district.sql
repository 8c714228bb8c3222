WITH lp AS (
  SELECT listing_id, arg_max_null(district_id, (fetched_at, fetch_id)) AS district_id
  FROM listing_pages GROUP BY listing_id
), ld AS (
  SELECT d.*, lp.district_id,
         CASE WHEN list_price > 0 THEN 1 - deal_price / list_price END AS discount
  FROM deals d JOIN lp USING (listing_id)
), agg AS (
  SELECT district_id, count(*) AS n_deals, count(discount) AS n_priced, avg(discount) AS mean_discount,
         quantile_cont(discount, 0.5) AS median_discount,
         count(*) FILTER (WHERE list_price > 0 AND deal_price > list_price) AS above
  FROM ld GROUP BY district_id
)
SELECT district_id, n_deals, n_priced, mean_discount, median_discount,
       CASE WHEN n_priced > 0 THEN above / n_priced END AS share_above_list
FROM agg
