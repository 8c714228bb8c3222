SELECT lower(regexp_replace(payment, '^\s+|\s+$', '', 'g')) AS payment_key, count(*) AS n,
       count(*) / sum(count(*)) OVER () AS share,
       CAST(sum(CAST(deal_price AS DECIMAL(18, 2))) AS DOUBLE) AS volume_wan
FROM deals GROUP BY 1
