SELECT max(pizzas) AS max_items
FROM (SELECT count(pizza_id) AS pizzas FROM delivered_pairs GROUP BY order_id)
