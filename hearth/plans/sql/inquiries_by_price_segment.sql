WITH w AS (
  SELECT listing_id, changed_at, arg_max_null(new_price, (recorded_at, new_price, source)) AS price
  FROM price_changes GROUP BY listing_id, changed_at
), seg AS (
  SELECT listing_id, changed_at AS seg_start,
         lead(changed_at) OVER (PARTITION BY listing_id ORDER BY changed_at) AS seg_end, price
  FROM w
), q AS (
  SELECT DISTINCT ON (inquiry_id) inquiry_id, listing_id, visitor_id, ts FROM inquiries
)
SELECT s.listing_id, s.seg_start, s.seg_end, s.price,
       count(q.inquiry_id) AS n_inquiries, count(DISTINCT q.visitor_id) AS n_visitors
FROM seg s LEFT JOIN q ON q.listing_id = s.listing_id AND q.ts >= s.seg_start
                       AND (s.seg_end IS NULL OR q.ts < s.seg_end)
GROUP BY s.listing_id, s.seg_start, s.seg_end, s.price
