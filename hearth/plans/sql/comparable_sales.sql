WITH latest AS (
  SELECT listing_id, district_id, nullif(regexp_extract(layout, '([0-9]+)室', 1), '') AS rooms, fetched_at AS last_seen,
         CASE WHEN regexp_full_match(regexp_replace(area, '^\s+|\s+$', '', 'g'), '[0-9]+(\.[0-9]*)?|\.[0-9]+')
              THEN CAST(regexp_replace(area, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS area
  FROM listing_pages QUALIFY row_number() OVER (PARTITION BY listing_id ORDER BY fetched_at DESC, fetch_id DESC) = 1
), offers AS (
  SELECT * FROM latest l WHERE area > 0
    AND NOT EXISTS (FROM deals d WHERE d.listing_id = l.listing_id)
    AND NOT EXISTS (FROM withdrawals w WHERE w.listing_id = l.listing_id AND w.withdrawn_at >= l.last_seen)
), sales AS (
  SELECT l.district_id, l.rooms, d.deal_id, d.signed_at, d.area_sqm,
         CASE WHEN deal_price >= 100000 THEN deal_price / 10000 ELSE deal_price END / area_sqm AS unit_price
  FROM (FROM deals QUALIFY row_number() OVER (PARTITION BY listing_id ORDER BY signed_at DESC, deal_id DESC) = 1) d
  JOIN latest l USING (listing_id) WHERE area_sqm > 0
)
SELECT o.listing_id,
       CAST(row_number() OVER (PARTITION BY o.listing_id ORDER BY round(abs(o.area - s.area_sqm), 2), s.signed_at DESC, s.deal_id) AS INTEGER) AS rank,
       s.deal_id, round(abs(o.area - s.area_sqm), 2) AS area_gap, s.unit_price
FROM offers o JOIN sales s ON o.district_id = s.district_id AND o.rooms = s.rooms
QUALIFY rank <= 5
