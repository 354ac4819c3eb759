SELECT * FROM runner_orders
UNION ALL
SELECT
    try_cast(typed[1] AS BIGINT), try_cast(typed[2] AS BIGINT),
    typed[3], typed[4], typed[5], typed[6]
FROM checked_feed
WHERE target = 'runner_orders' AND status = 'loaded'
