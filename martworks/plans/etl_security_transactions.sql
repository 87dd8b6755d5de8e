-- Trades with typed transaction dates.
SELECT client_id, security_id, CAST(transaction_date AS TIMESTAMP) AS transaction_date, transaction_type, quantity, currency, price
FROM trades
