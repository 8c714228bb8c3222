WITH lp AS (
  SELECT listing_id, arg_max_null(district_id, (fetched_at, fetch_id)) AS district_id
  FROM listing_pages GROUP BY listing_id
), u AS (
  SELECT ds.city, CAST(date_trunc('month', d.signed_at) AS DATE) AS month, d.deal_price / d.area_sqm AS unit_price
  FROM deals d JOIN lp USING (listing_id) LEFT JOIN districts ds ON ds.district_id = lp.district_id
  WHERE d.area_sqm > 0
), m AS (
  SELECT city, month, quantile_cont(unit_price, 0.5) AS y,
         CAST((year(month) - 2023) * 12 + month(month) - 1 AS DOUBLE) AS x
  FROM u GROUP BY city, month
), s AS (
  SELECT city, count(*) AS n_months, regr_sxx(y, x) AS sxx, regr_syy(y, x) AS syy, regr_sxy(y, x) AS sxy,
         avg(x) AS ax, avg(y) AS ay
  FROM m GROUP BY city
)
SELECT city,
       CASE WHEN n_months >= 2 AND sxx > 0 THEN sxy / sxx END AS slope,
       CASE WHEN n_months >= 2 AND sxx > 0 THEN ay - sxy / sxx * ax END AS intercept,
       CASE WHEN n_months >= 2 AND sxx > 0 AND syy > 0 THEN sxy * sxy / (sxx * syy) END AS r2,
       n_months
FROM s
