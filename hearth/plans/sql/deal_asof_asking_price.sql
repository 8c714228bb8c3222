WITH w AS (
  SELECT listing_id, changed_at, arg_max_null(new_price, (recorded_at, new_price, source)) AS price
  FROM price_changes GROUP BY listing_id, changed_at
), m AS (
  SELECT d.deal_id, d.listing_id, d.signed_at, d.deal_price, w.changed_at AS asking_at, w.price AS asking_price
  FROM deals d LEFT JOIN w ON w.listing_id = d.listing_id AND w.changed_at <= d.signed_at
  QUALIFY row_number() OVER (PARTITION BY d.deal_id ORDER BY w.changed_at DESC NULLS LAST) = 1
)
SELECT deal_id, listing_id, signed_at, asking_at, asking_price,
       CASE WHEN asking_price <> 0 THEN deal_price / asking_price - 1 END AS gap
FROM m
