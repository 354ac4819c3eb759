SELECT customer_id, pizza_name, count(*) AS items
FROM customer_orders
LEFT JOIN pizza_names USING (pizza_id)
GROUP BY ALL
