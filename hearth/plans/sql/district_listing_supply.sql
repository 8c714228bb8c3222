WITH f AS (
  SELECT DISTINCT ON (fetch_id) * FROM listing_pages
), m AS (
  SELECT listing_id, CAST(date_trunc('month', fetched_at) AS DATE) AS month,
         arg_max_null(district_id, (fetched_at, fetch_id)) AS district_id,
         arg_max_null(regexp_replace(total_price, '^\s+|\s+$', '', 'g'), (fetched_at, fetch_id)) AS p_txt,
         arg_max_null(regexp_replace(area, '^\s+|\s+$', '', 'g'), (fetched_at, fetch_id)) AS a_txt
  FROM f GROUP BY listing_id, month
), firsts AS (
  SELECT listing_id, CAST(date_trunc('month', min(fetched_at)) AS DATE) AS first_month FROM f GROUP BY listing_id
), u AS (
  SELECT m.*, firsts.first_month,
         CASE WHEN regexp_full_match(p_txt, '([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN CAST(p_txt AS DOUBLE) END AS p,
         CASE WHEN regexp_full_match(a_txt, '([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN CAST(a_txt AS DOUBLE) END AS a
  FROM m JOIN firsts USING (listing_id)
)
SELECT district_id, month, count(*) AS n_active,
       count(*) FILTER (WHERE first_month = month) AS n_new,
       quantile_cont(CASE WHEN a > 0 THEN p / a END, 0.5) AS median_unit_ask
FROM u GROUP BY district_id, month
