WITH latest AS (
  SELECT listing_id, district_id, layout, regexp_replace(built_year, '^\s+|\s+$', '', 'g') AS y_txt
  FROM listing_pages
  QUALIFY row_number() OVER (PARTITION BY listing_id ORDER BY fetched_at DESC, fetch_id DESC) = 1
)
SELECT d.deal_id, d.listing_id, d.signed_at, d.deal_price, l.district_id, ds.city, ds.zone, l.layout,
       CASE WHEN regexp_full_match(l.y_txt, '[0-9]{4}') THEN CAST(l.y_txt AS INTEGER) END AS built_year,
       lower(trim(regexp_replace(a.agency, '\s+', ' ', 'g'))) AS agency
FROM deals d JOIN latest l USING (listing_id)
LEFT JOIN districts ds ON ds.district_id = l.district_id
LEFT JOIN agents a ON a.agent_id = d.agent_id
