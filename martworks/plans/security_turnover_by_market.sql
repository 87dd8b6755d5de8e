-- Trade counts, volume and value per market, type, side and currency.
SELECT i.market, i.security_type, t.transaction_type, t.currency,
       CAST(count(*) AS BIGINT) AS n_trades, CAST(sum(t.quantity) AS BIGINT) AS quantity,
       CAST(sum(CAST(t.quantity AS DECIMAL(10,0)) * t.price) AS DECIMAL(36,2)) AS turnover
FROM trades t JOIN instruments i ON i.security_id = t.security_id
GROUP BY ALL
