-- Each run's staging delta: rows changed after the previous run time.
WITH runs AS (
    SELECT run, lag(run) OVER (ORDER BY run) AS prev
    FROM (SELECT snapshot_at AS run FROM product_snapshots UNION SELECT snapshot_at FROM supplier_snapshots)
),
delta AS (
    SELECT DISTINCT r.run AS run_at, p.id, p.supplier_id, p.name, p.price, p.quantity, p.last_update
    FROM product_snapshots p JOIN runs r ON p.snapshot_at = r.run
    WHERE p.last_update > coalesce(r.prev, TIMESTAMP '1900-01-01')
)
SELECT * FROM delta
