WITH q AS (
  SELECT DISTINCT ON (inquiry_id) inquiry_id, props FROM inquiries
), j AS (
  SELECT inquiry_id, CASE WHEN json_valid(props) AND json_type(CASE WHEN json_valid(props) THEN props END) = 'OBJECT'
                          THEN props END AS obj
  FROM q
)
SELECT inquiry_id,
       CASE WHEN json_type(obj, '$.device') = 'VARCHAR' THEN json_extract_string(obj, '$.device') END AS device,
       CASE WHEN json_type(obj, '$.budget_wan') IN ('UBIGINT', 'BIGINT')
                 AND CAST(json_extract(obj, '$.budget_wan') AS HUGEINT) BETWEEN -2147483648 AND 2147483647
            THEN CAST(json_extract(obj, '$.budget_wan') AS INTEGER) END AS budget_wan,
       CASE WHEN json_type(obj, '$.first_home') = 'BOOLEAN' THEN CAST(json_extract(obj, '$.first_home') AS BOOLEAN) END AS first_home,
       obj IS NOT NULL AS props_ok
FROM j
