SELECT DISTINCT order_id, customer_id, order_time FROM customer_orders
