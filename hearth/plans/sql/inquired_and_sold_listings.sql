WITH a AS (
  SELECT listing_id, count(DISTINCT inquiry_id) AS n_inquiries, min(ts) AS first_inquiry_at FROM inquiries GROUP BY 1
), s AS (
  SELECT listing_id, count(*) AS n_deals, min(signed_at) AS first_deal_at FROM deals GROUP BY 1
)
SELECT listing_id, n_inquiries, n_deals, first_inquiry_at, first_deal_at FROM a JOIN s USING (listing_id)
