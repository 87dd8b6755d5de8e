-- Movements above five times the lower median amount of their currency.
WITH med AS (
    SELECT currency, quantile_disc(amount, 0.5) AS median_amount FROM bank_movements GROUP BY currency
)
SELECT m.client_id, m.transaction_date, m.transaction_type, m.currency, m.amount,
       CAST(med.median_amount AS DECIMAL(15,2)) AS median_amount
FROM bank_movements m JOIN med ON m.currency = med.currency
WHERE m.amount > 5 * med.median_amount
