-- Bank movement rows occurring more than once.
SELECT client_id, transaction_id, transaction_date, transaction_type, account_number, currency, amount,
       CAST(count(*) AS BIGINT) AS copies
FROM bank_movements
GROUP BY ALL
HAVING count(*) > 1
