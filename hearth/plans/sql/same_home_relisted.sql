WITH RECURSIVE homes AS (
  SELECT listing_id, district_id, layout,
         CASE WHEN regexp_full_match(regexp_replace(area, '^\s+|\s+$', '', 'g'), '[0-9]+(\.[0-9]*)?|\.[0-9]+')
              THEN CAST(regexp_replace(area, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS area,
         regexp_replace(floor_info, '[^\p{L}\p{N}]', '', 'g') AS floor,
         regexp_replace(lower(regexp_extract(title, '^[^0-9]*')), '[\s\p{Z}]', '', 'g') AS community,
         (SELECT min(p.fetched_at) FROM listing_pages p WHERE p.listing_id = l.listing_id) AS first_seen, fetched_at AS last_seen
  FROM listing_pages l QUALIFY row_number() OVER (PARTITION BY listing_id ORDER BY fetched_at DESC, fetch_id DESC) = 1
), links AS (
  SELECT a.listing_id, b.listing_id AS previous_id
  FROM homes a LEFT JOIN homes b ON a.district_id = b.district_id AND a.layout = b.layout AND a.floor = b.floor AND a.community = b.community
    AND a.area > 0 AND b.area > 0 AND round(abs(a.area - b.area), 2) <= 1 AND b.last_seen < a.first_seen
  QUALIFY row_number() OVER (PARTITION BY a.listing_id ORDER BY b.last_seen DESC, b.listing_id DESC) = 1
), chains AS (
  SELECT listing_id, previous_id, listing_id AS home_id, 1 AS listing_no FROM links WHERE previous_id IS NULL
  UNION ALL
  SELECT l.listing_id, l.previous_id, c.home_id, c.listing_no + 1 FROM links l JOIN chains c ON l.previous_id = c.listing_id
)
SELECT * FROM chains
