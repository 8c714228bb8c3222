WITH ranked AS (
  SELECT *,
         row_number() OVER (PARTITION BY listing_id ORDER BY fetched_at DESC, fetch_id DESC) AS rn,
         min(fetched_at) OVER (PARTITION BY listing_id) AS first_seen,
         max(fetched_at) OVER (PARTITION BY listing_id) AS last_seen,
         count(DISTINCT fetch_id) OVER (PARTITION BY listing_id) AS n_fetches
  FROM listing_pages
), latest AS (
  SELECT *,
         regexp_replace(total_price, '^\s+|\s+$', '', 'g') AS p_txt,
         regexp_replace(area, '^\s+|\s+$', '', 'g') AS a_txt,
         regexp_replace(built_year, '^\s+|\s+$', '', 'g') AS y_txt
  FROM ranked WHERE rn = 1
)
SELECT l.listing_id, l.district_id, d.city, l.agent_id,
       CASE WHEN regexp_full_match(p_txt, '([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN CAST(p_txt AS DOUBLE) END AS price_wan,
       CASE WHEN regexp_full_match(a_txt, '([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN CAST(a_txt AS DOUBLE) END AS area_sqm,
       CASE WHEN regexp_full_match(y_txt, '[0-9]{4}') AND CAST(y_txt AS INTEGER) BETWEEN 1900 AND 2024
            THEN CAST(y_txt AS INTEGER) END AS built_year,
       l.layout, l.first_seen, l.last_seen, CAST(l.n_fetches AS BIGINT) AS n_fetches
FROM latest l LEFT JOIN districts d ON d.district_id = l.district_id
