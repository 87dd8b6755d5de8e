-- One profile row per client seen in bank movements.
SELECT client_id, CAST(count(*) AS BIGINT) AS n_movements,
       min(CAST(transaction_date AS TIMESTAMP)) AS first_at, max(CAST(transaction_date AS TIMESTAMP)) AS last_at,
       CAST(count(DISTINCT account_number) AS BIGINT) AS n_accounts,
       CAST(coalesce(sum(amount) FILTER (WHERE currency = 'USD'), 0) AS DECIMAL(25,2)) AS usd_total,
       CAST(coalesce(sum(amount) FILTER (WHERE currency = 'RUB'), 0) AS DECIMAL(25,2)) AS rub_total
FROM bank_movements
GROUP BY client_id
