-- Selected ods rows whose supplier had no surrogate id at that run.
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
)
SELECT r.run AS run_at, s.id, s.supplier_id, s.name, s.price, s.quantity, s.last_update
FROM selected s JOIN runs r ON r.k = s.k
WHERE s.first_k IS NULL OR s.first_k > s.k
