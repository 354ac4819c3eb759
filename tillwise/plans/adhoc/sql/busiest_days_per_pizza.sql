SELECT pizza_id, CAST(order_time AS DATE) AS order_date, count(*) AS items
FROM customer_orders
WHERE pizza_id IS NOT NULL AND order_time IS NOT NULL
GROUP BY pizza_id, order_date
QUALIFY count(*) = max(count(*)) OVER (PARTITION BY pizza_id)
