SELECT
    date_trunc('hour', order_time) AS hour_start,
    pizza_id,
    count(*) AS items,
    CAST(sum(if(pizza_id = 1, 12, 10)) AS BIGINT) AS ordered_value
FROM customer_orders
WHERE order_time IS NOT NULL
GROUP BY ALL
