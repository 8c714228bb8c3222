WITH a AS (SELECT DISTINCT listing_id FROM listing_pages WHERE year(fetched_at) = 2023),
     b AS (SELECT DISTINCT listing_id FROM listing_pages WHERE year(fetched_at) = 2024)
SELECT listing_id, 'both' AS years FROM (SELECT listing_id FROM a INTERSECT SELECT listing_id FROM b)
UNION ALL
SELECT listing_id, '2023' FROM (SELECT listing_id FROM a EXCEPT SELECT listing_id FROM b)
UNION ALL
SELECT listing_id, '2024' FROM (SELECT listing_id FROM b EXCEPT SELECT listing_id FROM a)
