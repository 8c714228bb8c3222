WITH closed AS (
  SELECT agent_id, count(*) AS n_deals, CAST(sum(CAST(deal_price AS DECIMAL(18, 2))) AS DOUBLE) AS volume_wan,
         CAST(quantile_cont(days_on_market, 0.5) AS DOUBLE) AS median_dom
  FROM deals WHERE agent_id IS NOT NULL GROUP BY agent_id
), latest AS (
  SELECT listing_id, agent_id FROM listing_pages
  QUALIFY row_number() OVER (PARTITION BY listing_id ORDER BY fetched_at DESC, fetch_id DESC) = 1
), asked AS (
  SELECT l.agent_id, count(DISTINCT q.inquiry_id) AS n_inquiries
  FROM inquiries q JOIN latest l USING (listing_id) WHERE l.agent_id IS NOT NULL GROUP BY l.agent_id
), card AS (
  SELECT a.agent_id, lower(trim(regexp_replace(a.agency, '\s+', ' ', 'g'))) AS agency_key,
         coalesce(c.n_deals, 0) AS n_deals, coalesce(c.volume_wan, 0.0) AS volume_wan, c.median_dom,
         coalesce(q.n_inquiries, 0) AS n_inquiries
  FROM agents a LEFT JOIN closed c USING (agent_id) LEFT JOIN asked q USING (agent_id)
)
SELECT *, CAST(dense_rank() OVER (PARTITION BY agency_key ORDER BY volume_wan DESC) AS INTEGER) AS rank_in_agency
FROM card
