-- The newest supplier snapshot with surrogate ids.
WITH key_map AS (
    SELECT CAST(row_number() OVER (ORDER BY first_seen, id) AS BIGINT) AS supplier_sk, id AS supplier_nk
    FROM (SELECT id, min(snapshot_at) AS first_seen FROM supplier_snapshots GROUP BY id)
)
SELECT DISTINCT k.supplier_sk AS id, s.name, s.contact_person, s.phone, s.email, s.postcode, s.country, s.region,
       s.city, s.street_address, s.last_update
FROM supplier_snapshots s JOIN key_map k ON k.supplier_nk = s.id
WHERE s.snapshot_at = (SELECT max(snapshot_at) FROM supplier_snapshots)
