-- Every entry of every well-formed rate document.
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
entries AS (
    SELECT doc_id, landed_at, rate_date, unnest(json_keys(j, '$.Valute')) AS code, j
    FROM parsed
    WHERE j IS NOT NULL AND rate_date IS NOT NULL AND has_valute
)
SELECT doc_id, landed_at,
       json_extract_string(json_extract(j, '$.Valute'), '$."' || code || '".CharCode') AS char_code,
       CAST(json_extract_string(json_extract(j, '$.Valute'), '$."' || code || '".Nominal') AS BIGINT) AS nominal,
       CAST(json_extract_string(json_extract(j, '$.Valute'), '$."' || code || '".Value') AS DECIMAL(12,4)) AS value,
       CAST(json_extract_string(json_extract(j, '$.Valute'), '$."' || code || '".Previous') AS DECIMAL(12,4)) AS previous,
       rate_date
FROM entries
