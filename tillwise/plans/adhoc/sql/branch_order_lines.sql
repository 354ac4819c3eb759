SELECT
    try_cast(typed[1] AS BIGINT) AS order_id,
    try_cast(typed[2] AS BIGINT) AS customer_id,
    try_cast(typed[3] AS BIGINT) AS pizza_id,
    typed[4] AS exclusions,
    typed[5] AS extras,
    try_cast(typed[6] AS TIMESTAMP) AS order_time
FROM checked_feed
WHERE target = 'customer_orders' AND status = 'loaded'
