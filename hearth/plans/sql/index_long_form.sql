SELECT district_id, make_date(year, CAST(substr(col, 2, 2) AS INTEGER), 1) AS month, index_value
FROM district_index
UNPIVOT INCLUDE NULLS (index_value FOR col IN (m01, m02, m03, m04, m05, m06, m07, m08, m09, m10, m11, m12))
