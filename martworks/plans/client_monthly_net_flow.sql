-- Per client, month and currency: flows by type and net inflow.
SELECT client_id, CAST(date_trunc('month', CAST(transaction_date AS TIMESTAMP)) AS DATE) AS month, currency,
       CAST(coalesce(sum(amount) FILTER (WHERE transaction_type = 'deposit'), 0) AS DECIMAL(25,2)) AS deposits,
       CAST(coalesce(sum(amount) FILTER (WHERE transaction_type = 'withdrawal'), 0) AS DECIMAL(25,2)) AS withdrawals,
       CAST(coalesce(sum(amount) FILTER (WHERE transaction_type = 'transfer'), 0) AS DECIMAL(25,2)) AS transfers,
       CAST(coalesce(sum(amount) FILTER (WHERE transaction_type = 'deposit'), 0)
            - coalesce(sum(amount) FILTER (WHERE transaction_type = 'withdrawal'), 0) AS DECIMAL(26,2)) AS net
FROM bank_movements
WHERE transaction_date IS NOT NULL
GROUP BY ALL
