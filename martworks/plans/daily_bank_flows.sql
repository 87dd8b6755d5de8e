-- Daily bank flows per transaction type and currency.
SELECT CAST(CAST(transaction_date AS TIMESTAMP) AS DATE) AS day, transaction_type, currency,
       CAST(count(*) AS BIGINT) AS n_rows, CAST(sum(amount) AS DECIMAL(25,2)) AS total_amount
FROM bank_movements
WHERE transaction_date IS NOT NULL
GROUP BY ALL
