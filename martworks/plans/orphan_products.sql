-- Product rows whose supplier is missing from the same snapshot.
SELECT DISTINCT p.snapshot_at, p.id, p.supplier_id
FROM product_snapshots p
WHERE NOT EXISTS (SELECT 1 FROM supplier_snapshots s WHERE s.snapshot_at = p.snapshot_at AND s.id = p.supplier_id)
