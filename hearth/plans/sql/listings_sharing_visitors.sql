WITH v AS (SELECT DISTINCT listing_id, visitor_id FROM inquiries),
n AS (SELECT listing_id, count(*) AS n FROM v GROUP BY 1),
pairs AS (
  SELECT a.listing_id AS listing_a, b.listing_id AS listing_b, count(*) AS n_shared
  FROM v a JOIN v b ON a.visitor_id = b.visitor_id AND a.listing_id < b.listing_id GROUP BY ALL
)
SELECT listing_a, listing_b, n_shared, n_shared / (a.n + b.n - n_shared) AS similarity
FROM pairs JOIN n a ON a.listing_id = listing_a JOIN n b ON b.listing_id = listing_b
WHERE n_shared >= 2 AND 5 * n_shared >= a.n + b.n - n_shared
