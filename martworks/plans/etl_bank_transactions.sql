-- Bank movements with typed transaction dates.
SELECT client_id, transaction_id, CAST(transaction_date AS TIMESTAMP) AS transaction_date, transaction_type, account_number, currency, amount
FROM bank_movements
