-- Rows of the newest product snapshot changed after 2025-10-01 02:00.
SELECT id, supplier_id, name, price, quantity, last_update
FROM product_snapshots
WHERE snapshot_at = (SELECT max(snapshot_at) FROM product_snapshots)
  AND last_update > TIMESTAMP '2025-10-01 02:00:00'
