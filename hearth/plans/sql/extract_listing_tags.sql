WITH f AS (
  SELECT DISTINCT ON (fetch_id) fetch_id, tags FROM listing_pages
), j AS (
  SELECT fetch_id, CASE WHEN json_valid(tags) AND json_type(CASE WHEN json_valid(tags) THEN tags END) = 'OBJECT'
                        THEN tags END AS obj
  FROM f
)
SELECT fetch_id,
       CASE WHEN json_type(obj, '$.subway') = 'BOOLEAN' THEN CAST(json_extract(obj, '$.subway') AS BOOLEAN) END AS subway,
       CASE WHEN json_type(obj, '$.tax_free') = 'VARCHAR' THEN json_extract_string(obj, '$.tax_free') END AS tax_free,
       CASE WHEN json_type(obj, '$.keys') IN ('UBIGINT', 'BIGINT')
                 AND CAST(json_extract(obj, '$.keys') AS HUGEINT) BETWEEN -2147483648 AND 2147483647
            THEN CAST(json_extract(obj, '$.keys') AS INTEGER) END AS keys,
       CASE WHEN json_type(obj, '$.vr') = 'BOOLEAN' THEN CAST(json_extract(obj, '$.vr') AS BOOLEAN) END AS vr,
       obj IS NOT NULL AS tags_ok
FROM j
