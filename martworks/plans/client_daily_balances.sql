-- Per client, currency and day: deposits, withdrawals, net and running balance.
WITH daily AS (
    SELECT client_id, currency, CAST(CAST(transaction_date AS TIMESTAMP) AS DATE) AS day,
           CAST(coalesce(sum(amount) FILTER (WHERE transaction_type = 'deposit'), 0) AS DECIMAL(25,2)) AS deposits,
           CAST(coalesce(sum(amount) FILTER (WHERE transaction_type = 'withdrawal'), 0) AS DECIMAL(25,2)) AS withdrawals
    FROM bank_movements
    WHERE transaction_date IS NOT NULL
    GROUP BY ALL
)
SELECT client_id, currency, day, deposits, withdrawals, CAST(deposits - withdrawals AS DECIMAL(26,2)) AS net,
       CAST(sum(deposits - withdrawals) OVER (PARTITION BY client_id, currency ORDER BY day
                                              ROWS UNBOUNDED PRECEDING) AS DECIMAL(36,2)) AS balance
FROM daily
