-- MD5 of the null-safe length:text encoding of each supplier source row.
SELECT snapshot_at, id, md5(concat_ws('|',
        CASE WHEN CAST(id AS VARCHAR) IS NULL THEN '\N' ELSE CAST(length(CAST(id AS VARCHAR)) AS VARCHAR) || ':' || CAST(id AS VARCHAR) END,
        CASE WHEN name IS NULL THEN '\N' ELSE CAST(length(name) AS VARCHAR) || ':' || name END,
        CASE WHEN contact_person IS NULL THEN '\N' ELSE CAST(length(contact_person) AS VARCHAR) || ':' || contact_person END,
        CASE WHEN phone IS NULL THEN '\N' ELSE CAST(length(phone) AS VARCHAR) || ':' || phone END,
        CASE WHEN email IS NULL THEN '\N' ELSE CAST(length(email) AS VARCHAR) || ':' || email END,
        CASE WHEN postcode IS NULL THEN '\N' ELSE CAST(length(postcode) AS VARCHAR) || ':' || postcode END,
        CASE WHEN country IS NULL THEN '\N' ELSE CAST(length(country) AS VARCHAR) || ':' || country END,
        CASE WHEN region IS NULL THEN '\N' ELSE CAST(length(region) AS VARCHAR) || ':' || region END,
        CASE WHEN city IS NULL THEN '\N' ELSE CAST(length(city) AS VARCHAR) || ':' || city END,
        CASE WHEN street_address IS NULL THEN '\N' ELSE CAST(length(street_address) AS VARCHAR) || ':' || street_address END,
        CASE WHEN last_update IS NULL THEN '\N' ELSE CAST(length(strftime(last_update, '%Y-%m-%d %H:%M:%S.%f')) AS VARCHAR) || ':' || strftime(last_update, '%Y-%m-%d %H:%M:%S.%f') END)) AS fingerprint
FROM supplier_snapshots
