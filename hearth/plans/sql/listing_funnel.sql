WITH seen AS (
  SELECT listing_id, count(DISTINCT fetch_id) AS n_fetches, min(fetched_at) AS first_seen, max(fetched_at) AS last_seen
  FROM listing_pages GROUP BY listing_id
), w AS (
  SELECT listing_id, changed_at, arg_max_null(new_price, (recorded_at, new_price, source)) AS price
  FROM price_changes GROUP BY listing_id, changed_at
), ev AS (
  SELECT listing_id, count(*) AS n_price_events, count(*) FILTER (WHERE price < prev) AS n_cuts FROM (
    SELECT *, lag(price) OVER (PARTITION BY listing_id ORDER BY changed_at) AS prev FROM w
  ) GROUP BY listing_id
), q AS (
  SELECT listing_id, count(DISTINCT inquiry_id) AS n_inquiries, count(DISTINCT visitor_id) AS n_visitors
  FROM inquiries GROUP BY listing_id
), s AS (
  SELECT listing_id, min(signed_at) AS first_deal_at FROM deals GROUP BY listing_id
)
SELECT listing_id, n_fetches, first_seen, last_seen,
       coalesce(n_price_events, 0) AS n_price_events, coalesce(n_cuts, 0) AS n_cuts,
       coalesce(n_inquiries, 0) AS n_inquiries, coalesce(n_visitors, 0) AS n_visitors,
       first_deal_at IS NOT NULL AS sold, first_deal_at
FROM seen LEFT JOIN ev USING (listing_id) LEFT JOIN q USING (listing_id) LEFT JOIN s USING (listing_id)
