-- Newest change time and row count per source snapshot.
SELECT 'suppliers' AS table_name, snapshot_at, max(last_update) AS max_last_update, CAST(count(*) AS BIGINT) AS n_rows
FROM supplier_snapshots GROUP BY snapshot_at
UNION ALL
SELECT 'products', snapshot_at, max(last_update), CAST(count(*) AS BIGINT)
FROM product_snapshots GROUP BY snapshot_at
