WITH firsts AS (
  SELECT listing_id, ts, lower(regexp_replace(channel, '^\s+|\s+$', '', 'g')) AS channel_key FROM inquiries
  QUALIFY row_number() OVER (PARTITION BY listing_id ORDER BY ts, inquiry_id) = 1
), marked AS (
  SELECT *, EXISTS (SELECT 1 FROM deals d WHERE d.listing_id = firsts.listing_id
                    AND signed_at >= ts AND signed_at <= ts + INTERVAL 2160 HOUR) AS sold
  FROM firsts
)
SELECT channel_key, CAST(date_trunc('month', ts) AS DATE) AS month, count(*) AS n_listings,
       count(*) FILTER (WHERE sold) AS n_sold_90d, count(*) FILTER (WHERE sold) / count(*) AS conversion
FROM marked GROUP BY 1, 2
