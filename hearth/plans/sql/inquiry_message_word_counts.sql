WITH q AS (
  SELECT DISTINCT ON (inquiry_id) inquiry_id, channel, message FROM inquiries
), w AS (
  SELECT lower(regexp_replace(channel, '^\s+|\s+$', '', 'g')) AS channel_key,
         lower(unnest(regexp_extract_all(message, '\p{L}+'))) AS word
  FROM q WHERE message IS NOT NULL
)
SELECT channel_key, word, count(*) AS n FROM w GROUP BY 1, 2
