SELECT CAST(hour(order_time) AS INTEGER) AS hour_of_day, count(pizza_id) AS items
FROM customer_orders
GROUP BY ALL
