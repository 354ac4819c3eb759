SELECT customer_id, order_time, order_id, pizza_id
FROM customer_orders
QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY order_time, order_id, pizza_id) = 1
