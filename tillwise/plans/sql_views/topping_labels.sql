-- Every known topping with its smallest name.
SELECT topping_id, min(topping_name) AS topping_name
FROM pizza_toppings
WHERE topping_id IS NOT NULL
GROUP BY topping_id
