-- Distinct price and quantity states per product across snapshots.
WITH rows AS (
    -- of different rows in one snapshot the one changed last counts, then the larger price and quantity
    SELECT id, snapshot_at, price, quantity, last_update FROM product_snapshots
    QUALIFY row_number() OVER (PARTITION BY id, snapshot_at ORDER BY last_update DESC NULLS LAST,
                               price DESC NULLS LAST, quantity DESC NULLS LAST) = 1
),
marked AS (
    SELECT *, row_number() OVER w AS seq,
           CASE WHEN row_number() OVER w = 1
                  OR lag(price) OVER w IS DISTINCT FROM price
                  OR lag(quantity) OVER w IS DISTINCT FROM quantity THEN 1 ELSE 0 END AS start
    FROM rows
    WINDOW w AS (PARTITION BY id ORDER BY snapshot_at)
),
stated AS (
    SELECT *, sum(start) OVER (PARTITION BY id ORDER BY seq ROWS UNBOUNDED PRECEDING) AS state FROM marked
)
SELECT id, min(snapshot_at) AS first_seen, arg_min(price, seq) AS price,
       arg_min(quantity, seq) AS quantity, arg_min(last_update, seq) AS last_update,
       CAST(count(DISTINCT snapshot_at) AS BIGINT) AS n_snapshots
FROM stated
GROUP BY id, state
