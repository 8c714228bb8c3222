WITH f AS (
  SELECT DISTINCT ON (fetch_id) fetch_id, listing_id, total_price, area FROM listing_pages
), v AS (
  SELECT coalesce(
           CASE WHEN regexp_full_match(regexp_replace(total_price, '^\s+|\s+$', '', 'g'), '([0-9]+(\.[0-9]*)?|\.[0-9]+)')
                THEN CAST(regexp_replace(total_price, '^\s+|\s+$', '', 'g') AS DOUBLE) END > 0
           AND CASE WHEN regexp_full_match(regexp_replace(area, '^\s+|\s+$', '', 'g'), '([0-9]+(\.[0-9]*)?|\.[0-9]+)')
                THEN CAST(regexp_replace(area, '^\s+|\s+$', '', 'g') AS DOUBLE) END > 0, false) AS valid
  FROM f
), lp AS (
  SELECT listing_id, arg_max_null(district_id, (fetched_at, fetch_id)) AS district_id
  FROM listing_pages GROUP BY listing_id
), ld AS (
  SELECT d.*, lp.district_id, ds.city FROM deals d JOIN lp USING (listing_id)
  LEFT JOIN districts ds ON ds.district_id = lp.district_id
)
SELECT 'listing_pages_clean' AS table_name, count(*) FILTER (WHERE valid) AS n_rows FROM v
UNION ALL SELECT 'listing_pages_quarantine', count(*) FILTER (WHERE NOT valid) FROM v
UNION ALL SELECT 'listing_state', count(DISTINCT listing_id) FROM listing_pages
UNION ALL SELECT 'price_history', count(*) FROM (SELECT DISTINCT listing_id, changed_at FROM price_changes)
UNION ALL SELECT 'district_month_report', count(*) FROM (SELECT DISTINCT district_id, date_trunc('month', signed_at) FROM ld)
UNION ALL SELECT 'city_year_summary', count(*) FROM (
  SELECT city, year(signed_at) FROM ld GROUP BY ROLLUP (city, year(signed_at)))
