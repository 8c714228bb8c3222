WITH lp AS (
  SELECT listing_id, arg_max_null(district_id, (fetched_at, fetch_id)) AS district_id
  FROM listing_pages GROUP BY listing_id
), per AS (
  SELECT lp.district_id, d.agent_id, count(*) AS n_deals,
         CAST(sum(CAST(deal_price AS DECIMAL(18, 2))) AS DOUBLE) AS volume_wan
  FROM deals d JOIN lp USING (listing_id) WHERE d.agent_id IS NOT NULL
  GROUP BY 1, 2
)
SELECT district_id, CAST(rank AS INTEGER) AS rank, agent_id, n_deals, volume_wan FROM (
  SELECT *, row_number() OVER (PARTITION BY district_id ORDER BY n_deals DESC, volume_wan DESC, agent_id) AS rank
  FROM per
) WHERE rank <= 5
