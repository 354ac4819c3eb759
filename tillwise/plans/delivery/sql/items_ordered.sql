SELECT count(*) AS items FROM customer_orders
