WITH f AS (
  SELECT DISTINCT ON (fetch_id) *, regexp_replace(total_price, '^\s+|\s+$', '', 'g') AS p FROM listing_pages
), priced AS (
  SELECT * REPLACE (CASE WHEN regexp_full_match(p, '([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN p END AS p) FROM f
), filled AS (
  SELECT *, last_value(CAST(p AS DOUBLE) IGNORE NULLS) OVER (PARTITION BY listing_id ORDER BY fetched_at, fetch_id
         ROWS UNBOUNDED PRECEDING) AS price_wan
  FROM priced
), shown AS (
  SELECT *, {'a': price_wan, 'b': district_id, 'c': agent_id, 'd': layout, 'e': decoration, 'f': description} AS s FROM filled
), marked AS (
  SELECT *, CASE WHEN lag(s) OVER w IS DISTINCT FROM s THEN 1 ELSE 0 END AS is_new
  FROM shown WINDOW w AS (PARTITION BY listing_id ORDER BY fetched_at, fetch_id)
), numbered AS (
  SELECT *, CAST(sum(is_new) OVER (PARTITION BY listing_id ORDER BY fetched_at, fetch_id) AS INTEGER) AS version FROM marked
), runs AS (
  SELECT listing_id, version, min(fetched_at) AS valid_from, any_value(s) AS s, count(*) AS n_fetches FROM numbered GROUP BY 1, 2
)
SELECT listing_id, version, valid_from, lead(valid_from) OVER (PARTITION BY listing_id ORDER BY version) AS valid_to,
       s.a AS price_wan, s.b AS district_id, s.c AS agent_id, s.d AS layout, s.e AS decoration, s.f AS description, n_fetches
FROM runs
