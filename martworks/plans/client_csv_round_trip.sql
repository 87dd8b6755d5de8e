-- A CSV round trip returns the raw client records unchanged.
SELECT client_id, client_name, client_email, client_phone, client_address FROM client_records
