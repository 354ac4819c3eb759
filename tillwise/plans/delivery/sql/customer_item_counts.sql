SELECT customer_id, pizza_id, count(*) AS items
FROM customer_orders
GROUP BY ALL
