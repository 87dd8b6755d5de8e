-- Client ids with more than one raw row: all rows and distinct versions.
SELECT client_id, CAST(sum(n) AS BIGINT) AS n_rows, CAST(count(*) AS BIGINT) AS n_versions
FROM (SELECT client_id, client_name, client_email, client_phone, client_address, count(*) AS n
      FROM client_records
      GROUP BY ALL)
GROUP BY client_id
HAVING sum(n) > 1
