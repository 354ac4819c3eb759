SELECT order_id, count(*) AS items, min(order_time) AS order_time, min(customer_id) AS customer_id
FROM customer_orders
WHERE order_id IS NOT NULL
GROUP BY order_id
