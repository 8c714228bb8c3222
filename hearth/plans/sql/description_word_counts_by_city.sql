WITH latest AS (
  SELECT listing_id, district_id, description FROM listing_pages
  QUALIFY row_number() OVER (PARTITION BY listing_id ORDER BY fetched_at DESC, fetch_id DESC) = 1
), w AS (
  SELECT d.city, l.listing_id, lower(unnest(regexp_extract_all(l.description, '\p{L}+'))) AS word
  FROM latest l LEFT JOIN districts d ON d.district_id = l.district_id
  WHERE l.description IS NOT NULL
)
SELECT city, word, count(*) AS n, count(DISTINCT listing_id) AS n_listings FROM w GROUP BY city, word
