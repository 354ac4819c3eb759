-- Every order's size and earliest time.
SELECT order_id, count(*) AS items, min(order_time) AS order_time
FROM customer_orders
WHERE order_id IS NOT NULL
GROUP BY order_id
