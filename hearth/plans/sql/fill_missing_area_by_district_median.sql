WITH latest AS (
  SELECT listing_id, district_id, regexp_replace(area, '^\s+|\s+$', '', 'g') AS a_txt FROM listing_pages
  QUALIFY row_number() OVER (PARTITION BY listing_id ORDER BY fetched_at DESC, fetch_id DESC) = 1
), a AS (
  SELECT listing_id, district_id,
         CASE WHEN regexp_full_match(a_txt, '([0-9]+(\.[0-9]*)?|\.[0-9]+)') AND CAST(a_txt AS DOUBLE) > 0
              THEN CAST(a_txt AS DOUBLE) END AS area_sqm
  FROM latest
), m AS (
  SELECT district_id, quantile_cont(area_sqm, 0.5) AS med FROM a WHERE district_id IS NOT NULL GROUP BY district_id
)
SELECT a.listing_id, a.district_id, a.area_sqm, coalesce(a.area_sqm, m.med) AS area_filled,
       a.area_sqm IS NULL AND m.med IS NOT NULL AS filled
FROM a LEFT JOIN m ON m.district_id = a.district_id
