WITH lp AS (
  SELECT listing_id, arg_max_null(district_id, (fetched_at, fetch_id)) AS district_id
  FROM listing_pages GROUP BY listing_id
), p AS (
  SELECT ds.city, lower(regexp_replace(d.payment, '^\s+|\s+$', '', 'g')) AS pay
  FROM deals d JOIN lp USING (listing_id) LEFT JOIN districts ds ON ds.district_id = lp.district_id
)
SELECT city,
       CAST(nullif(count(*) FILTER (WHERE pay = 'mortgage'), 0) AS BIGINT) AS mortgage,
       CAST(nullif(count(*) FILTER (WHERE pay = 'cash'), 0) AS BIGINT) AS cash,
       CAST(nullif(count(*) FILTER (WHERE pay = 'provident fund'), 0) AS BIGINT) AS provident_fund,
       CAST(nullif(count(*) FILTER (WHERE pay = 'combined'), 0) AS BIGINT) AS combined,
       CAST(nullif(count(*) FILTER (WHERE pay IS NULL OR pay NOT IN ('mortgage', 'cash', 'provident fund', 'combined')), 0) AS BIGINT) AS other,
       count(*) AS total
FROM p GROUP BY city
