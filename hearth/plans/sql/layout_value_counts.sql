WITH latest AS (
  SELECT * FROM listing_pages
  QUALIFY row_number() OVER (PARTITION BY listing_id ORDER BY fetched_at DESC, fetch_id DESC) = 1
)
SELECT layout, count(*) AS n, count(*) / sum(count(*)) OVER () AS share
FROM latest GROUP BY layout
