WITH events AS (
  SELECT listing_id, changed_at, new_price AS price FROM price_changes
  QUALIFY row_number() OVER (PARTITION BY listing_id, changed_at ORDER BY recorded_at DESC, new_price DESC) = 1
), steps AS (
  SELECT *, lag(price) OVER w AS prev, first_value(price) OVER w AS first_price
  FROM events WINDOW w AS (PARTITION BY listing_id ORDER BY changed_at)
), owners AS (
  SELECT listing_id, agent_id FROM listing_pages
  QUALIFY row_number() OVER (PARTITION BY listing_id ORDER BY fetched_at DESC, fetch_id DESC) = 1
), sold AS (
  SELECT listing_id, owners.agent_id, min(signed_at) AS sold_at FROM owners JOIN deals d USING (listing_id)
  WHERE owners.agent_id IS NOT NULL GROUP BY listing_id, owners.agent_id
), cuts AS (
  SELECT listing_id, sum(prev - price) / nullif(any_value(first_price), 0) AS total_cut
  FROM steps JOIN sold USING (listing_id) WHERE changed_at < sold_at AND price < prev GROUP BY 1
)
SELECT agent_id, count(*) AS n_sold, count(cuts.listing_id) AS n_cut, count(cuts.listing_id) / count(*) AS share_cut,
       quantile_cont(total_cut, 0.5) AS median_total_cut
FROM sold LEFT JOIN cuts USING (listing_id) GROUP BY agent_id
