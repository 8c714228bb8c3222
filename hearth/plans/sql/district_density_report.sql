WITH lp AS (
  SELECT listing_id, arg_max_null(district_id, (fetched_at, fetch_id)) AS district_id
  FROM listing_pages GROUP BY listing_id
), nl AS (
  SELECT district_id, count(*) AS n_listings FROM lp GROUP BY district_id
), nd AS (
  SELECT lp.district_id, count(*) AS n_deals FROM deals d JOIN lp USING (listing_id) GROUP BY lp.district_id
)
SELECT ds.district_id, ds.city, ds.district_name,
       CASE WHEN ds.area_km2 <> 0 THEN ds.population / ds.area_km2 END AS density,
       coalesce(nl.n_listings, 0) AS n_listings, coalesce(nd.n_deals, 0) AS n_deals,
       CASE WHEN ds.population <> 0 THEN coalesce(nd.n_deals, 0) * 10000 / ds.population END AS deals_per_10k
FROM districts ds LEFT JOIN nl USING (district_id) LEFT JOIN nd USING (district_id)
