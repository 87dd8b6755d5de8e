-- Source rows breaking the declared column rules.
SELECT 'suppliers' AS table_name, snapshot_at, id, 'id' AS column_name, 'null' AS problem FROM supplier_snapshots WHERE id IS NULL
UNION ALL
SELECT 'suppliers' AS table_name, snapshot_at, id, 'name' AS column_name, 'null' AS problem FROM supplier_snapshots WHERE name IS NULL
UNION ALL
SELECT 'suppliers' AS table_name, snapshot_at, id, 'last_update' AS column_name, 'null' AS problem FROM supplier_snapshots WHERE last_update IS NULL
UNION ALL
SELECT 'suppliers' AS table_name, snapshot_at, id, 'name' AS column_name, 'too_long' AS problem FROM supplier_snapshots WHERE length(name) > 255
UNION ALL
SELECT 'suppliers' AS table_name, snapshot_at, id, 'contact_person' AS column_name, 'too_long' AS problem FROM supplier_snapshots WHERE length(contact_person) > 255
UNION ALL
SELECT 'suppliers' AS table_name, snapshot_at, id, 'email' AS column_name, 'too_long' AS problem FROM supplier_snapshots WHERE length(email) > 255
UNION ALL
SELECT 'suppliers' AS table_name, snapshot_at, id, 'phone' AS column_name, 'too_long' AS problem FROM supplier_snapshots WHERE length(phone) > 50
UNION ALL
SELECT 'products' AS table_name, snapshot_at, id, 'id' AS column_name, 'null' AS problem FROM product_snapshots WHERE id IS NULL
UNION ALL
SELECT 'products' AS table_name, snapshot_at, id, 'supplier_id' AS column_name, 'null' AS problem FROM product_snapshots WHERE supplier_id IS NULL
UNION ALL
SELECT 'products' AS table_name, snapshot_at, id, 'name' AS column_name, 'null' AS problem FROM product_snapshots WHERE name IS NULL
UNION ALL
SELECT 'products' AS table_name, snapshot_at, id, 'last_update' AS column_name, 'null' AS problem FROM product_snapshots WHERE last_update IS NULL
UNION ALL
SELECT 'products' AS table_name, snapshot_at, id, 'name' AS column_name, 'too_long' AS problem FROM product_snapshots WHERE length(name) > 255
