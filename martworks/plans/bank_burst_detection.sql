-- Clients with at least 20 movements at one identical instant.
SELECT client_id, CAST(transaction_date AS TIMESTAMP) AS transaction_date, CAST(count(*) AS BIGINT) AS n_rows,
       CAST(count(*) FILTER (WHERE currency = 'USD') AS BIGINT) AS n_usd,
       CAST(count(*) FILTER (WHERE currency = 'RUB') AS BIGINT) AS n_rub
FROM bank_movements
WHERE transaction_date IS NOT NULL
GROUP BY ALL
HAVING count(*) >= 20
