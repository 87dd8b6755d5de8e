-- Contact-data problems, one row per record and problem.
WITH r AS (
    SELECT client_id, client_email, client_phone, client_address,
           client_email IS NULL OR trim(client_email) = '' AS email_missing,
           client_phone IS NULL OR trim(client_phone) = '' AS phone_missing
    FROM client_records
)
SELECT client_id, 'email_missing' AS problem, CAST(NULL AS VARCHAR) AS value FROM r WHERE email_missing
UNION ALL
SELECT client_id, 'email_malformed', client_email FROM r
WHERE NOT email_missing
  AND (len(string_split(trim(client_email), '@')) <> 2
       OR string_split(trim(client_email), '@')[1] = ''
       OR string_split(trim(client_email), '@')[2] = ''
       OR regexp_matches(trim(client_email), '\s'))
UNION ALL
SELECT client_id, 'phone_missing', CAST(NULL AS VARCHAR) FROM r WHERE phone_missing
UNION ALL
SELECT client_id, 'phone_unmatched', client_phone FROM r
WHERE NOT phone_missing AND regexp_replace(client_phone, '[01+]*\D?(\d{3})\D?(\d{3})\D?(\d{4})(x?\d*)', '+1-\1-\2-\3\4', 'g') = client_phone
UNION ALL
SELECT client_id, 'address_one_line', client_address FROM r
WHERE client_address IS NOT NULL AND strpos(client_address, chr(10)) = 0
