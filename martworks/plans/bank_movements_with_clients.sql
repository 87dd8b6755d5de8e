-- Bank movements with the cleaned client name.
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
)
SELECT m.client_id, c.client_name, CAST(m.transaction_date AS TIMESTAMP) AS transaction_date,
       m.transaction_type, m.currency, m.amount
FROM bank_movements m JOIN clients c ON c.client_id = m.client_id
