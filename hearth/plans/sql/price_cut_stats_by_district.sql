WITH w AS (
  SELECT listing_id, changed_at, arg_max_null(new_price, (recorded_at, new_price, source)) AS price
  FROM price_changes GROUP BY listing_id, changed_at
), c AS (
  SELECT listing_id, changed_at,
         price / nullif(lag(price) OVER (PARTITION BY listing_id ORDER BY changed_at), 0) - 1 AS change,
         row_number() OVER (PARTITION BY listing_id ORDER BY changed_at) AS seq
  FROM w
), lp AS (
  SELECT listing_id, arg_max_null(district_id, (fetched_at, fetch_id)) AS district_id
  FROM listing_pages GROUP BY listing_id
)
SELECT lp.district_id, CAST(date_trunc('month', c.changed_at) AS DATE) AS month,
       count(*) AS n_changes,
       count(*) FILTER (WHERE change < 0) AS n_cuts,
       count(*) FILTER (WHERE change > 0) AS n_raises,
       quantile_cont(change, 0.5) FILTER (WHERE change < 0) AS median_cut
FROM c JOIN lp USING (listing_id)
WHERE c.seq > 1
GROUP BY 1, 2
