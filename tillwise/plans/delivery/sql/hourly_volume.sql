SELECT date_trunc('hour', order_time) AS hour_start, count(pizza_id) AS items
FROM customer_orders
GROUP BY ALL
