WITH lp AS (
  SELECT listing_id, arg_max_null(district_id, (fetched_at, fetch_id)) AS district_id
  FROM listing_pages GROUP BY listing_id
), c AS (
  SELECT ds.zone, lower(regexp_replace(d.payment, '^\s+|\s+$', '', 'g')) AS payment_key,
         CAST(year(d.signed_at) AS INTEGER) AS deal_year, d.deal_price
  FROM deals d JOIN lp USING (listing_id) LEFT JOIN districts ds ON ds.district_id = lp.district_id
)
SELECT zone, payment_key, deal_year, CAST(grouping(zone, payment_key, deal_year) AS INTEGER) AS grouping_level,
       count(*) AS n_deals, CAST(sum(CAST(deal_price AS DECIMAL(18, 2))) AS DOUBLE) AS volume_wan
FROM c GROUP BY CUBE (zone, payment_key, deal_year)
