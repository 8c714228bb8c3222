SELECT deal_id, listing_id, signed_at, deal_price, list_price, area_sqm, days_on_market,
       coalesce(lower(regexp_replace(payment, '^\s+|\s+$', '', 'g')), 'unknown') AS payment
FROM deals WHERE list_price IS NOT NULL AND area_sqm IS NOT NULL AND days_on_market IS NOT NULL
