-- Running USD balance per client and day, valued at the USD rate in force that day.
WITH docs AS (
    SELECT doc_id, landed_at, file_name, CASE WHEN json_valid(body) THEN body::JSON END AS j
    FROM rate_feed
),
parsed AS (
    SELECT doc_id, landed_at, file_name, j,
           CASE WHEN json_type(j, '$.Date') = 'VARCHAR'
                 AND regexp_matches(left(json_extract_string(j, '$.Date'), 10), '^\d{4}-\d{2}-\d{2}$')
                THEN try_cast(left(json_extract_string(j, '$.Date'), 10) AS DATE) END AS rate_date,
           coalesce(json_type(j, '$.Valute') = 'OBJECT', false) AS has_valute
    FROM docs
),
usd_rows AS (
    SELECT doc_id, landed_at, rate_date, json_extract(j, '$.Valute.USD') AS e
    FROM parsed
    WHERE j IS NOT NULL AND rate_date IS NOT NULL AND has_valute AND json_extract(j, '$.Valute.USD') IS NOT NULL
),
typed AS (
    SELECT json_extract_string(e, '$.CharCode') AS char_code,
           json_extract_string(e, '$.ID') AS id,
           json_extract_string(e, '$.Name') AS name,
           CAST(json_extract_string(e, '$.Nominal') AS BIGINT) AS nominal,
           json_extract_string(e, '$.NumCode') AS num_code,
           CAST(json_extract_string(e, '$.Previous') AS DECIMAL(12,4)) AS previous,
           CAST(json_extract_string(e, '$.Value') AS DECIMAL(12,4)) AS value,
           rate_date, landed_at, doc_id
    FROM usd_rows
),
rate_history AS (
    SELECT char_code, id, name, nominal, num_code, previous, value, rate_date
    FROM (SELECT *, row_number() OVER (PARTITION BY char_code, rate_date ORDER BY landed_at DESC, doc_id DESC) AS rn
          FROM typed)
    WHERE rn = 1
),
daily AS (
    SELECT client_id, CAST(CAST(transaction_date AS TIMESTAMP) AS DATE) AS day,
           coalesce(sum(amount) FILTER (WHERE transaction_type = 'deposit'), 0)
           - coalesce(sum(amount) FILTER (WHERE transaction_type = 'withdrawal'), 0) AS net
    FROM bank_movements
    WHERE transaction_date IS NOT NULL AND currency = 'USD'
    GROUP BY ALL
),
bal AS (
    SELECT client_id, day,
           CAST(sum(net) OVER (PARTITION BY client_id ORDER BY day ROWS UNBOUNDED PRECEDING) AS DECIMAL(36,2)) AS usd_balance,
           (SELECT max(rate_date) FROM rate_history WHERE rate_date <= day) AS rd
    FROM daily
)
SELECT b.client_id, b.day, b.usd_balance, r.rate_date, r.value AS rate,
       CAST(b.usd_balance * r.value AS DECIMAL(38,6)) AS balance_rub
FROM bal b LEFT JOIN rate_history r ON r.rate_date = b.rd
