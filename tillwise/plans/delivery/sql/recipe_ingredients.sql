SELECT pizza_id, topping_id, topping_name
FROM recipe_ids
JOIN pizza_toppings USING (topping_id)
