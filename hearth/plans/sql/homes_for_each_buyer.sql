WITH told AS (
  SELECT visitor_id, ts, inquiry_id, CASE WHEN json_valid(props) THEN props END AS obj FROM inquiries
), buyers AS (
  SELECT visitor_id, CAST(json_extract(obj, '$.budget_wan') AS BIGINT) AS budget_wan FROM told
  WHERE json_type(obj) = 'OBJECT' AND json_type(obj, '$.budget_wan') IN ('UBIGINT', 'BIGINT')
    AND CAST(json_extract(obj, '$.budget_wan') AS HUGEINT) BETWEEN 1 AND 9223372036854775807
  QUALIFY row_number() OVER (PARTITION BY visitor_id ORDER BY ts DESC, inquiry_id DESC) = 1
), latest AS (
  SELECT listing_id, district_id, fetched_at AS last_seen, min(fetched_at) OVER (PARTITION BY listing_id) AS first_seen,
         CASE WHEN regexp_full_match(regexp_replace(total_price, '^\s+|\s+$', '', 'g'), '[0-9]+(\.[0-9]*)?|\.[0-9]+')
              THEN CAST(regexp_replace(total_price, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS asking_wan
  FROM listing_pages QUALIFY row_number() OVER (PARTITION BY listing_id ORDER BY fetched_at DESC, fetch_id DESC) = 1
), offers AS (
  SELECT * FROM latest l WHERE asking_wan > 0
    AND NOT EXISTS (FROM deals d WHERE d.listing_id = l.listing_id)
    AND NOT EXISTS (FROM withdrawals w WHERE w.listing_id = l.listing_id AND w.withdrawn_at >= l.last_seen)
), asked AS (
  SELECT DISTINCT visitor_id, listing_id FROM inquiries
), wishes AS (
  SELECT DISTINCT visitor_id, district_id FROM asked JOIN latest USING (listing_id)
)
SELECT visitor_id,
       CAST(row_number() OVER (PARTITION BY visitor_id ORDER BY first_seen DESC, listing_id DESC) AS INTEGER) AS rank,
       listing_id, budget_wan, asking_wan
FROM buyers JOIN wishes USING (visitor_id) JOIN offers USING (district_id)
WHERE asking_wan <= budget_wan
  AND NOT EXISTS (FROM asked a WHERE a.visitor_id = buyers.visitor_id AND a.listing_id = offers.listing_id)
QUALIFY rank <= 10
