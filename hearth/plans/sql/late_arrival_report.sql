WITH f AS (
  SELECT fetch_id, count(*) AS copies, any_value(ingested_at) AS ingested_at, any_value(fetched_at) AS fetched_at
  FROM listing_pages GROUP BY fetch_id
), lag AS (
  SELECT *, CAST(ingested_at AS DATE) AS ingest_day,
         epoch_us(ingested_at) - epoch_us(fetched_at) AS lag_us
  FROM f
)
SELECT ingest_day,
       CAST(sum(copies) AS BIGINT) AS n_rows,
       count(*) AS n_fetches,
       CAST(sum(copies) AS BIGINT) - count(*) AS n_repeats,
       count(*) FILTER (WHERE lag_us > 86400000000) AS n_late,
       max(lag_us) / 3600000000.0 AS max_lag_hours
FROM lag GROUP BY ingest_day
