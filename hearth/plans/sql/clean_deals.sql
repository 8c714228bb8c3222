SELECT deal_id, listing_id, agent_id, signed_at,
       CASE WHEN deal_price >= 100000 THEN deal_price / 10000 ELSE deal_price END AS price_wan,
       coalesce(deal_price >= 100000, false) AS repaired,
       row_number() OVER (PARTITION BY listing_id ORDER BY signed_at DESC, deal_id DESC) = 1 AS stands,
       list_price, area_sqm, days_on_market, lower(regexp_replace(payment, '^\s+|\s+$', '', 'g')) AS payment_key
FROM deals
