-- Rate documents that cannot feed the USD history, with the first failing reason.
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
)
SELECT doc_id, file_name,
       CASE WHEN j IS NULL THEN 'malformed'
            WHEN rate_date IS NULL THEN 'no_date'
            WHEN NOT has_valute THEN 'no_rates'
            WHEN json_extract(j, '$.Valute.USD') IS NULL THEN 'missing_code' END AS reason
FROM parsed
WHERE j IS NULL OR rate_date IS NULL OR NOT has_valute OR json_extract(j, '$.Valute.USD') IS NULL
