WITH f AS (
  SELECT DISTINCT ON (fetch_id) * FROM listing_pages
), ranked AS (
  SELECT *,
         row_number() OVER (PARTITION BY listing_id ORDER BY fetched_at DESC, fetch_id DESC) AS rn,
         min(fetched_at) OVER (PARTITION BY listing_id) AS first_seen,
         max(fetched_at) OVER (PARTITION BY listing_id) AS last_seen,
         count(*) OVER (PARTITION BY listing_id) AS n_fetches
  FROM f
), latest AS (
  SELECT *, regexp_replace(total_price, '^\s+|\s+$', '', 'g') AS p_txt, regexp_replace(area, '^\s+|\s+$', '', 'g') AS a_txt
  FROM ranked WHERE rn = 1
)
SELECT listing_id, fetch_id,
       CASE WHEN regexp_full_match(p_txt, '([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN CAST(p_txt AS DOUBLE) END AS price_wan,
       CASE WHEN regexp_full_match(a_txt, '([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN CAST(a_txt AS DOUBLE) END AS area_sqm,
       first_seen, last_seen, CAST(n_fetches AS BIGINT) AS n_fetches
FROM latest
