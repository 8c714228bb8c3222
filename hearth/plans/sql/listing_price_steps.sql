WITH w AS (
  SELECT listing_id, changed_at, arg_max_null(new_price, (recorded_at, new_price, source)) AS price
  FROM price_changes GROUP BY listing_id, changed_at
), s AS (
  SELECT *, price - lag(price) OVER (PARTITION BY listing_id ORDER BY changed_at) AS change,
         lag(price) OVER (PARTITION BY listing_id ORDER BY changed_at) AS prev
  FROM w
)
SELECT listing_id, changed_at, price, change,
       CASE WHEN prev <> 0 THEN change / prev END AS change_pct,
       CAST(sum(CASE WHEN change < 0 THEN 1 ELSE 0 END) OVER (PARTITION BY listing_id ORDER BY changed_at
            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS INTEGER) AS cuts_so_far,
       avg(price) OVER (PARTITION BY listing_id ORDER BY changed_at ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS avg3
FROM s
