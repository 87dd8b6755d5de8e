-- Net quantity per client and security.
SELECT client_id, security_id,
       CAST(coalesce(sum(quantity) FILTER (WHERE transaction_type = 'buy'), 0) AS BIGINT) AS bought,
       CAST(coalesce(sum(quantity) FILTER (WHERE transaction_type = 'sell'), 0) AS BIGINT) AS sold,
       CAST(coalesce(sum(quantity) FILTER (WHERE transaction_type = 'buy'), 0)
            - coalesce(sum(quantity) FILTER (WHERE transaction_type = 'sell'), 0) AS BIGINT) AS net_quantity,
       CAST(count(*) AS BIGINT) AS n_trades
FROM trades
GROUP BY client_id, security_id
