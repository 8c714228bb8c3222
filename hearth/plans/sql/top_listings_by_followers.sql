WITH per AS (
  SELECT listing_id, max(followers) AS max_followers,
         arg_max_null(district_id, (fetched_at, fetch_id)) AS district_id
  FROM listing_pages GROUP BY listing_id
)
SELECT CAST(row_number() OVER (ORDER BY max_followers DESC, listing_id) AS INTEGER) AS rank,
       listing_id, max_followers, district_id
FROM per WHERE max_followers IS NOT NULL
ORDER BY max_followers DESC, listing_id LIMIT 20
