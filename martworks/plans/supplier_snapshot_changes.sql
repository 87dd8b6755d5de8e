-- Suppliers added, removed or changed between consecutive snapshots.
WITH s AS (SELECT DISTINCT * FROM supplier_snapshots),
runs AS (SELECT snapshot_at, dense_rank() OVER (ORDER BY snapshot_at) AS run FROM (SELECT DISTINCT snapshot_at FROM s)),
r AS (   -- all rows of a supplier in one snapshot together
    SELECT s.id, runs.run,
           list(DISTINCT (s.name, s.contact_person, s.phone, s.email, s.postcode, s.country, s.region, s.city,
                          s.street_address, s.last_update)::VARCHAR ORDER BY
                         (s.name, s.contact_person, s.phone, s.email, s.postcode, s.country, s.region, s.city,
                          s.street_address, s.last_update)::VARCHAR) AS state
    FROM s JOIN runs USING (snapshot_at) GROUP BY s.id, runs.run
),
pairs AS (
    SELECT coalesce(b.id, a.id) AS id, coalesce(b.run, a.run + 1) AS run,
           CASE WHEN a.id IS NULL THEN 'added'
                WHEN b.id IS NULL THEN 'removed'
                WHEN a.state IS DISTINCT FROM b.state THEN 'changed' END AS change
    FROM r b FULL OUTER JOIN r a ON a.id = b.id AND a.run + 1 = b.run
)
SELECT runs.snapshot_at AS run_at, pairs.id, pairs.change
FROM pairs JOIN runs USING (run)
WHERE pairs.change IS NOT NULL AND pairs.run > 1
