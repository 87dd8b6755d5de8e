-- Client ids linked through shared e-mail or phone keys, grouped into connected clusters.
WITH RECURSIVE keyed AS (
    SELECT client_id, 'e' AS kind, nullif(lower(trim(client_email)), '') AS k FROM client_records
    UNION ALL
    SELECT client_id, 'p', CASE WHEN length(regexp_replace(split_part(client_phone, 'x', 1), '[^0-9]', '', 'g')) >= 10
                                THEN right(regexp_replace(split_part(client_phone, 'x', 1), '[^0-9]', '', 'g'), 10) END
    FROM client_records
),
star AS (
    SELECT client_id, min(client_id) OVER (PARTITION BY kind, k) AS hub FROM keyed WHERE k IS NOT NULL
),
links AS (
    SELECT client_id AS src, hub AS dst FROM star
    UNION
    SELECT hub, client_id FROM star
),
walk(node, reach) AS (
    SELECT DISTINCT client_id, client_id FROM client_records
    UNION
    SELECT w.node, l.dst FROM walk w JOIN links l ON l.src = w.reach
),
clusters AS (SELECT node, min(reach) AS cluster_id FROM walk GROUP BY node)
SELECT node AS client_id, cluster_id, CAST(count(*) OVER (PARTITION BY cluster_id) AS BIGINT) AS cluster_size
FROM clusters
