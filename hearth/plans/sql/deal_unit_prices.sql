SELECT deal_id, listing_id, signed_at, deal_price, area_sqm, deal_price / area_sqm AS unit_price,
       deal_price / area_sqm * 10000 AS unit_price_cny, deal_price > list_price AS over_list
FROM deals WHERE area_sqm > 0 AND deal_price > 0
