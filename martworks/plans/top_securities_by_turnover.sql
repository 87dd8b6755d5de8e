-- Ten most traded securities per currency.
WITH per AS (
    SELECT currency, security_id, CAST(sum(CAST(quantity AS DECIMAL(10,0)) * price) AS DECIMAL(36,2)) AS turnover
    FROM trades GROUP BY currency, security_id
),
ranked AS (
    SELECT *, CAST(row_number() OVER (PARTITION BY currency ORDER BY turnover DESC, security_id) AS BIGINT) AS rank
    FROM per
)
SELECT r.currency, r.rank, r.security_id, i.security_name, r.turnover
FROM ranked r LEFT JOIN instruments i ON i.security_id = r.security_id
WHERE r.rank <= 10
