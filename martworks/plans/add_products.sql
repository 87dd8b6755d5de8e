-- dds products after inserting the requested new products.
WITH RECURSIVE runs AS (
    SELECT run, row_number() OVER (ORDER BY run) AS k, lag(run) OVER (ORDER BY run) AS prev
    FROM (SELECT snapshot_at AS run FROM product_snapshots UNION SELECT snapshot_at FROM supplier_snapshots)
),
delta AS (
    SELECT DISTINCT r.k, p.id, p.supplier_id, p.name, p.price, p.quantity, p.last_update
    FROM product_snapshots p JOIN runs r ON p.snapshot_at = r.run
    WHERE p.last_update > coalesce(r.prev, TIMESTAMP '1900-01-01')
),
ods_at AS (
    SELECT r.k, d.id, d.supplier_id, d.name, d.price, d.quantity, d.last_update
    FROM runs r JOIN delta d ON d.k <= r.k
    QUALIFY row_number() OVER (PARTITION BY r.k, d.id ORDER BY d.k DESC) = 1
),
smap AS (
    SELECT s.id AS nk, row_number() OVER (ORDER BY min(r.k), s.id) AS sk, min(r.k) AS first_k
    FROM supplier_snapshots s JOIN runs r ON r.run = s.snapshot_at GROUP BY s.id
),
pmap AS (
    SELECT id AS nk, row_number() OVER (ORDER BY min(k), id) AS sk FROM delta GROUP BY id
),
cand AS (
    SELECT o.*, s.sk AS ssk, s.first_k FROM ods_at o LEFT JOIN smap s ON s.nk = o.supplier_id
),
marks(k, im) AS (
    SELECT 0, TIMESTAMP '1900-01-01'
    UNION ALL
    SELECT m.k + 1,
           greatest(m.im, coalesce((SELECT max(c.last_update) FROM cand c
                                    WHERE c.k = m.k + 1 AND c.last_update > m.im AND c.first_k <= m.k + 1), m.im))
    FROM marks m WHERE m.k < (SELECT max(k) FROM runs)
),
selected AS (
    SELECT c.*, m.im FROM cand c JOIN marks m ON m.k = c.k - 1 WHERE c.last_update > m.im
),
accepted AS (
    SELECT s.k, p.sk AS id, s.ssk AS supplier_id, s.name, s.price, s.quantity, s.last_update
    FROM selected s JOIN pmap p ON p.nk = s.id
    WHERE s.first_k <= s.k
),
integ_at AS (
    SELECT r.k, a.id, a.supplier_id, a.name, a.price, a.quantity, a.last_update
    FROM runs r JOIN accepted a ON a.k <= r.k
    QUALIFY row_number() OVER (PARTITION BY r.k, a.id ORDER BY a.k DESC) = 1
),
dds_marks(k, dm) AS (
    SELECT 0, TIMESTAMP '1900-01-01'
    UNION ALL
    SELECT m.k + 1,
           greatest(m.dm, coalesce((SELECT max(i.last_update) FROM integ_at i
                                    WHERE i.k = m.k + 1 AND i.last_update > m.dm), m.dm))
    FROM dds_marks m WHERE m.k < (SELECT max(k) FROM runs)
),
received AS (
    SELECT i.* FROM integ_at i JOIN dds_marks m ON m.k = i.k - 1 WHERE i.last_update > m.dm
),
dds AS (
    SELECT CAST(id AS BIGINT) AS id, CAST(supplier_id AS BIGINT) AS supplier_id, name, price, quantity, last_update
    FROM received
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY k DESC) = 1
),
key_map AS (
    SELECT CAST(row_number() OVER (ORDER BY first_seen, id) AS BIGINT) AS supplier_sk, id AS supplier_nk
    FROM (SELECT id, min(snapshot_at) AS first_seen FROM supplier_snapshots GROUP BY id)
),
adds AS (
    SELECT CAST((SELECT coalesce(max(id), 0) FROM dds) + row_number() OVER (ORDER BY e.edit_id) AS BIGINT) AS id,
           CAST(coalesce(km.supplier_sk, e.supplier_id) AS BIGINT) AS supplier_id, e.product_name AS name,
           e.price, e.quantity, e.requested_at AS last_update
    FROM product_edits e LEFT JOIN key_map km ON km.supplier_nk = e.supplier_id
    WHERE e.action = 'add'
),
upd AS (
    SELECT CAST(p.sk AS BIGINT) AS id, e.product_name, e.price, e.quantity, e.requested_at
    FROM product_edits e JOIN pmap p ON p.nk = e.product_id
    WHERE e.action = 'update'
    QUALIFY row_number() OVER (PARTITION BY p.sk ORDER BY e.edit_id DESC) = 1
),
del AS (
    SELECT DISTINCT CAST(p.sk AS BIGINT) AS id FROM product_edits e JOIN pmap p ON p.nk = e.product_id
    WHERE e.action = 'delete'
)
SELECT d.id, d.supplier_id, d.name, d.price, d.quantity, d.last_update
FROM dds d 

UNION ALL
SELECT * FROM adds
