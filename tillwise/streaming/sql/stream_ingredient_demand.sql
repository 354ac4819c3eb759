SELECT CAST(order_time AS DATE) AS order_date, topping_id, count(*) AS quantity
FROM used_toppings
GROUP BY ALL
