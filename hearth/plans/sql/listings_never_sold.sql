WITH per AS (
  SELECT listing_id, arg_max_null(district_id, (fetched_at, fetch_id)) AS district_id, max(fetched_at) AS last_seen
  FROM listing_pages GROUP BY listing_id
)
SELECT * FROM per WHERE listing_id NOT IN (SELECT listing_id FROM deals WHERE listing_id IS NOT NULL)
