WITH clients AS (
    SELECT client_id,
           CASE WHEN list_has_any(list_filter(regexp_split_to_array(client_name, '\s+'), lambda t: t <> ''), ['Dr.', 'Miss', 'Mr.', 'Mrs.', 'Ms.', 'DDS', 'DVM', 'MD', 'PhD'])
         THEN array_to_string(list_filter(regexp_split_to_array(client_name, '\s+'),
                                          lambda t: t <> '' AND NOT list_contains(['Dr.', 'Miss', 'Mr.', 'Mrs.', 'Ms.', 'DDS', 'DVM', 'MD', 'PhD'], t)), ' ')
         ELSE client_name END AS client_name,
           client_email,
           regexp_replace(client_phone, '[01+]*\D?(\d{3})\D?(\d{3})\D?(\d{4})(x?\d*)', '+1-\1-\2-\3\4', 'g') AS client_phone,
           split_part(client_address, chr(10), 1) AS client_address,
           CASE WHEN strpos(client_address, chr(10)) > 0 THEN substr(client_address, strpos(client_address, chr(10)) + 1) END AS client_address_opt
    FROM client_records
),
docs AS (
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
latest AS (
    SELECT * FROM rate_history WHERE rate_date = (SELECT max(rate_date) FROM rate_history)
),
conv AS (
    SELECT char_code AS currency, value AS factor, rate_date FROM latest
),
totals AS (
    SELECT m.client_id, c.client_name, m.transaction_type,
           CAST(sum(m.amount * v.factor) AS DECIMAL(38,6)) AS total_amount,
           max(v.rate_date) AS date
    FROM bank_movements m
    JOIN conv v ON m.currency = v.currency
    JOIN clients c ON c.client_id = m.client_id
    GROUP BY m.client_id, c.client_name, m.transaction_type
)
SELECT * FROM totals
