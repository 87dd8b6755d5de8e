-- Dense surrogate ids in order of first appearance, then natural id.
WITH key_map AS (
    SELECT CAST(row_number() OVER (ORDER BY first_seen, id) AS BIGINT) AS supplier_sk, id AS supplier_nk
    FROM (SELECT id, min(snapshot_at) AS first_seen FROM supplier_snapshots GROUP BY id)
)
SELECT * FROM key_map
