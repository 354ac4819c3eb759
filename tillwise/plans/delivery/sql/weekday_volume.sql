SELECT rpad(lower(dayname(order_time)), 9, ' ') AS weekday, count(pizza_id) AS items
FROM customer_orders
GROUP BY ALL
