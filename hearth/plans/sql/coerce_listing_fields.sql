WITH f AS (
  SELECT DISTINCT ON (fetch_id) fetch_id, total_price, area, built_year FROM listing_pages
), t AS (
  SELECT fetch_id, total_price, area, built_year,
         regexp_replace(total_price, '^\s+|\s+$', '', 'g') AS p_txt,
         regexp_replace(area, '^\s+|\s+$', '', 'g') AS a_txt,
         regexp_replace(built_year, '^\s+|\s+$', '', 'g') AS y_txt
  FROM f
), p AS (
  SELECT *,
         CASE WHEN regexp_full_match(p_txt, '([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN CAST(p_txt AS DOUBLE) END AS price_wan,
         CASE WHEN regexp_full_match(a_txt, '([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN CAST(a_txt AS DOUBLE) END AS area_sqm,
         CASE WHEN regexp_full_match(y_txt, '[0-9]{4}') THEN CAST(y_txt AS INTEGER) END AS year_int
  FROM t
)
SELECT fetch_id, price_wan, area_sqm, year_int AS built_year,
       total_price IS NOT NULL AND price_wan IS NULL AS price_bad,
       area IS NOT NULL AND area_sqm IS NULL AS area_bad,
       built_year IS NOT NULL AND year_int IS NULL AS year_bad
FROM p
