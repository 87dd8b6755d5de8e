-- Raw and normalised client phones.
SELECT client_id, client_phone, regexp_replace(client_phone, '[01+]*\D?(\d{3})\D?(\d{3})\D?(\d{4})(x?\d*)', '+1-\1-\2-\3\4', 'g') AS phone
FROM client_records
