WITH v AS (
  SELECT column_name, value FROM (
    SELECT CAST(fetch_id AS VARCHAR) AS fetch_id, CAST(listing_id AS VARCHAR) AS listing_id,
           CAST(fetched_at AS VARCHAR) AS fetched_at, CAST(ingested_at AS VARCHAR) AS ingested_at,
           CAST(district_id AS VARCHAR) AS district_id, CAST(agent_id AS VARCHAR) AS agent_id,
           title, total_price, area, layout, floor_info, built_year, orientation, decoration,
           CAST(followers AS VARCHAR) AS followers, tags, description
    FROM listing_pages
  ) UNPIVOT INCLUDE NULLS (value FOR column_name IN (
    fetch_id, listing_id, fetched_at, ingested_at, district_id, agent_id, title, total_price, area,
    layout, floor_info, built_year, orientation, decoration, followers, tags, description))
)
SELECT column_name,
       count(*) AS n_rows,
       count(*) FILTER (WHERE value IS NULL) AS n_nulls,
       count(DISTINCT value) AS n_distinct,
       count(*) FILTER (WHERE value IS NULL) / count(*) AS null_share
FROM v GROUP BY column_name
