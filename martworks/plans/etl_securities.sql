-- The securities master, unchanged.
SELECT security_id, security_name, security_type, market FROM instruments
