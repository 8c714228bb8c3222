WITH latest AS (
  SELECT listing_id, district_id, fetched_at AS last_seen FROM listing_pages
  QUALIFY row_number() OVER (PARTITION BY listing_id ORDER BY fetched_at DESC, fetch_id DESC) = 1
), gone AS (
  SELECT listing_id, district_id, withdrawn_at, lower(regexp_replace(reason, '^\s+|\s+$', '', 'g')) AS reason_key
  FROM withdrawals w JOIN latest l USING (listing_id)
  WHERE withdrawn_at >= last_seen AND NOT EXISTS (FROM deals d WHERE d.listing_id = w.listing_id)
  QUALIFY row_number() OVER (PARTITION BY listing_id ORDER BY withdrawn_at, recorded_at DESC, reason_key DESC NULLS LAST) = 1
), counts AS (
  SELECT district_id, CAST(date_trunc('month', withdrawn_at) AS DATE) AS month, reason_key, count(*) AS n_listings FROM gone GROUP BY ALL
)
SELECT *, n_listings / sum(n_listings) OVER (PARTITION BY district_id, month) AS share FROM counts
