-- dds products with the name of their supplier's active version.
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
rows AS (
    SELECT DISTINCT km.supplier_sk AS sk, r.k, s.name, s.contact_person, s.phone, s.email, s.postcode, s.country,
           s.region, s.city, s.street_address, s.last_update
    FROM supplier_snapshots s JOIN runs r ON r.run = s.snapshot_at JOIN key_map km ON km.supplier_nk = s.id
),
island AS (
    SELECT *, k - row_number() OVER (PARTITION BY sk ORDER BY k) AS grp FROM rows
),
streak AS (
    SELECT * FROM island i
    WHERE grp = (SELECT min(grp) FROM island j WHERE j.sk = i.sk)
),
flagged AS (
    SELECT *, row_number() OVER w = 1
              OR (lag(name) OVER w, lag(contact_person) OVER w, lag(phone) OVER w, lag(email) OVER w,
                  lag(postcode) OVER w, lag(country) OVER w, lag(region) OVER w, lag(city) OVER w,
                  lag(street_address) OVER w, lag(last_update) OVER w)
                 IS DISTINCT FROM (name, contact_person, phone, email, postcode, country, region, city,
                                   street_address, last_update) AS starts,
           row_number() OVER w = 1 AS first_version,
           max(k) OVER (PARTITION BY sk) AS last_k
    FROM streak
    WINDOW w AS (PARTITION BY sk ORDER BY k)
),
versions AS (
    SELECT *, CASE WHEN first_version THEN TIMESTAMP '1900-01-01' ELSE last_update END AS date_effective_from,
           md5(concat_ws('|',
        CASE WHEN CAST(sk AS VARCHAR) IS NULL THEN '\N' ELSE CAST(length(CAST(sk AS VARCHAR)) AS VARCHAR) || ':' || CAST(sk AS VARCHAR) END,
        CASE WHEN name IS NULL THEN '\N' ELSE CAST(length(name) AS VARCHAR) || ':' || name END,
        CASE WHEN contact_person IS NULL THEN '\N' ELSE CAST(length(contact_person) AS VARCHAR) || ':' || contact_person END,
        CASE WHEN phone IS NULL THEN '\N' ELSE CAST(length(phone) AS VARCHAR) || ':' || phone END,
        CASE WHEN email IS NULL THEN '\N' ELSE CAST(length(email) AS VARCHAR) || ':' || email END,
        CASE WHEN postcode IS NULL THEN '\N' ELSE CAST(length(postcode) AS VARCHAR) || ':' || postcode END,
        CASE WHEN country IS NULL THEN '\N' ELSE CAST(length(country) AS VARCHAR) || ':' || country END,
        CASE WHEN region IS NULL THEN '\N' ELSE CAST(length(region) AS VARCHAR) || ':' || region END,
        CASE WHEN city IS NULL THEN '\N' ELSE CAST(length(city) AS VARCHAR) || ':' || city END,
        CASE WHEN street_address IS NULL THEN '\N' ELSE CAST(length(street_address) AS VARCHAR) || ':' || street_address END,
        CASE WHEN last_update IS NULL THEN '\N' ELSE CAST(length(strftime(last_update, '%Y-%m-%d %H:%M:%S.%f')) AS VARCHAR) || ':' || strftime(last_update, '%Y-%m-%d %H:%M:%S.%f') END)) AS hash
    FROM flagged WHERE starts
),
dim AS (
    SELECT sk AS id, name, contact_person, phone, email, postcode, country, region, city, street_address,
           date_effective_from,
           coalesce(lead(last_update) OVER (PARTITION BY sk ORDER BY k),
                    CASE WHEN last_k < (SELECT max(k) FROM runs)
                         THEN (SELECT run FROM runs WHERE runs.k = last_k + 1) ELSE TIMESTAMP '9999-01-01' END)
               AS date_effective_to,
           lead(k) OVER (PARTITION BY sk ORDER BY k) IS NULL AND last_k = (SELECT max(k) FROM runs) AS is_active,
           hash
    FROM versions
)
SELECT p.id, p.supplier_id, d.name AS supplier_name, p.name AS product_name, p.price, p.quantity, p.last_update
FROM dds p JOIN dim d ON d.id = p.supplier_id AND d.is_active
