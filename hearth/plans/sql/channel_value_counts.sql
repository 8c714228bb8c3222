WITH q AS (SELECT DISTINCT ON (inquiry_id) inquiry_id, channel FROM inquiries),
c AS (
  SELECT channel, lower(regexp_replace(channel, '^\s+|\s+$', '', 'g')) AS channel_key, count(*) AS n
  FROM q GROUP BY channel
)
SELECT channel, channel_key, n, n / sum(n) OVER () AS share,
       CAST(sum(n) OVER (PARTITION BY channel_key) AS BIGINT) AS key_n
FROM c
