WITH w AS (
  SELECT listing_id, changed_at, arg_max_null(new_price, (recorded_at, new_price, source)) AS price
  FROM price_changes GROUP BY listing_id, changed_at
), q AS (
  SELECT DISTINCT ON (inquiry_id) inquiry_id, listing_id, ts,
         CASE WHEN json_valid(props) THEN props END AS jp
  FROM inquiries
), qb AS (
  SELECT inquiry_id, listing_id, ts,
         CASE WHEN json_type(jp) = 'OBJECT' AND json_type(jp, '$.budget_wan') IN ('UBIGINT', 'BIGINT')
                   AND CAST(json_extract(jp, '$.budget_wan') AS HUGEINT) BETWEEN -2147483648 AND 2147483647
              THEN CAST(json_extract(jp, '$.budget_wan') AS INTEGER) END AS budget_wan
  FROM q
), asked AS (
  SELECT qb.*, w.price AS asking
  FROM qb LEFT JOIN w ON w.listing_id = qb.listing_id AND w.changed_at <= qb.ts
  QUALIFY row_number() OVER (PARTITION BY qb.inquiry_id ORDER BY w.changed_at DESC NULLS LAST) = 1
), lp AS (
  SELECT listing_id, arg_max_null(district_id, (fetched_at, fetch_id)) AS district_id
  FROM listing_pages GROUP BY listing_id
), agg AS (
  SELECT lp.district_id, count(*) AS n_inquiries,
         count(*) FILTER (WHERE budget_wan IS NOT NULL AND asking IS NOT NULL) AS n_compared,
         count(*) FILTER (WHERE budget_wan IS NOT NULL AND asking IS NOT NULL AND budget_wan >= asking) AS n_within
  FROM asked JOIN lp USING (listing_id) GROUP BY lp.district_id
)
SELECT district_id, n_inquiries, n_compared, n_within,
       CASE WHEN n_compared > 0 THEN n_within / n_compared END AS share_within
FROM agg
