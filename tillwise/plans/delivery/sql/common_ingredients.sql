SELECT topping_id, topping_name, count(*) AS recipes
FROM recipe_ids
JOIN pizza_toppings USING (topping_id)
GROUP BY ALL
