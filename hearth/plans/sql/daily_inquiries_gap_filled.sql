WITH q AS (
  SELECT DISTINCT ON (inquiry_id) inquiry_id, channel, visitor_id, ts FROM inquiries
), d AS (
  SELECT lower(regexp_replace(channel, '^\s+|\s+$', '', 'g')) AS channel_key, CAST(ts AS DATE) AS day,
         count(*) AS n, count(DISTINCT visitor_id) AS n_visitors
  FROM q GROUP BY 1, 2
), span AS (
  SELECT channel_key, min(day) AS lo, max(day) AS hi FROM d GROUP BY 1
), cal AS (
  SELECT channel_key, CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS day FROM span
), filled AS (
  SELECT cal.channel_key, cal.day, coalesce(d.n, 0) AS n, coalesce(d.n_visitors, 0) AS n_visitors
  FROM cal LEFT JOIN d ON d.channel_key IS NOT DISTINCT FROM cal.channel_key AND d.day = cal.day
)
SELECT channel_key, day, n, n_visitors FROM filled
