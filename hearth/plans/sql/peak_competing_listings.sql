WITH seen AS (
  SELECT listing_id, arg_max(district_id, (fetched_at, fetch_id)) AS district_id, min(fetched_at) AS first_seen, max(fetched_at) AS last_seen
  FROM listing_pages GROUP BY 1
), stays AS (
  SELECT district_id, first_seen AS begins, coalesce(
    (SELECT max(signed_at) FROM deals d WHERE d.listing_id = seen.listing_id),
    (SELECT min(withdrawn_at) FROM withdrawals w WHERE w.listing_id = seen.listing_id AND withdrawn_at >= last_seen),
    (SELECT max(fetched_at) FROM listing_pages)) AS ends
  FROM seen
), kept AS (FROM stays WHERE ends >= begins
), counted AS (
  SELECT a.district_id, a.begins AS moment, count(DISTINCT b.rowid_) AS n
  FROM (SELECT DISTINCT district_id, begins FROM kept) a
  JOIN (SELECT *, row_number() OVER () AS rowid_ FROM kept) b ON a.district_id = b.district_id AND a.begins BETWEEN b.begins AND b.ends
  GROUP BY ALL
), peaks AS (FROM counted QUALIFY row_number() OVER (PARTITION BY district_id ORDER BY n DESC, moment) = 1)
SELECT district_id, (SELECT count(*) FROM kept k WHERE k.district_id = p.district_id) AS n_listings, n AS peak_listings, moment AS peak_from,
       (SELECT min(ends) FROM kept k WHERE k.district_id = p.district_id AND ends >= moment) AS peak_to
FROM peaks p
