WITH lp AS (
  SELECT listing_id, arg_max_null(district_id, (fetched_at, fetch_id)) AS district_id
  FROM listing_pages GROUP BY listing_id
), idx AS (
  SELECT district_id, make_date(year, CAST(substr(col, 2, 2) AS INTEGER), 1) AS month, index_value
  FROM district_index
  UNPIVOT (index_value FOR col IN (m01, m02, m03, m04, m05, m06, m07, m08, m09, m10, m11, m12))
), m AS (
  SELECT lp.district_id, CAST(date_trunc('month', d.signed_at) AS DATE) AS month,
         quantile_cont(d.deal_price / d.area_sqm, 0.5) AS m
  FROM deals d JOIN lp USING (listing_id) WHERE d.area_sqm > 0 GROUP BY 1, 2
), j AS (
  SELECT idx.district_id, idx.index_value, m.m FROM idx JOIN m USING (district_id, month)
), r AS (
  SELECT district_id, count(*) AS n_months, corr(m, index_value) AS r FROM j GROUP BY district_id
)
SELECT district_id, n_months, CASE WHEN n_months >= 2 AND NOT isnan(r) THEN r END AS r FROM r
