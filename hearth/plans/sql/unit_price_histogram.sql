WITH v AS (
  SELECT deal_price / area_sqm AS u FROM deals WHERE area_sqm > 0
), b AS (
  SELECT CASE WHEN u < 0 THEN 0 WHEN u >= 16 THEN 33 ELSE CAST(floor(u / 0.5) AS INTEGER) + 1 END AS bin FROM v
), bins AS (
  SELECT CAST(range AS INTEGER) AS bin FROM range(0, 34)
)
SELECT bins.bin,
       CASE WHEN bins.bin > 0 THEN CAST((bins.bin - 1) * 0.5 AS DOUBLE) END AS bin_lo,
       CASE WHEN bins.bin <= 32 THEN CAST(bins.bin * 0.5 AS DOUBLE) END AS bin_hi,
       count(b.bin) AS n
FROM bins LEFT JOIN b USING (bin) GROUP BY bins.bin
