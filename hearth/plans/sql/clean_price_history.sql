WITH w AS (
  SELECT listing_id, changed_at,
         arg_max_null(new_price, (recorded_at, new_price, source)) AS price,
         arg_max_null(source, (recorded_at, new_price, source)) AS src,
         max(recorded_at) AS recorded_at
  FROM price_changes GROUP BY listing_id, changed_at
)
SELECT listing_id, changed_at, price,
       lag(price) OVER (PARTITION BY listing_id ORDER BY changed_at) AS prev_price,
       CAST(row_number() OVER (PARTITION BY listing_id ORDER BY changed_at) AS INTEGER) AS seq,
       lower(regexp_replace(src, '^\s+|\s+$', '', 'g')) AS source,
       recorded_at
FROM w
