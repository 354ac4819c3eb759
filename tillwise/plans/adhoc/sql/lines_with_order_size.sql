SELECT order_id, customer_id, pizza_id, count(*) OVER (PARTITION BY order_id) AS number_pizza
FROM customer_orders
WHERE order_id IS NOT NULL
