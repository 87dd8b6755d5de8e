-- Client addresses split at the first line feed.
SELECT client_id, split_part(client_address, chr(10), 1) AS client_address, CASE WHEN strpos(client_address, chr(10)) > 0 THEN substr(client_address, strpos(client_address, chr(10)) + 1) END AS client_address_opt
FROM client_records
