SELECT * FROM customer_orders LEFT JOIN pizza_names USING (pizza_id)
