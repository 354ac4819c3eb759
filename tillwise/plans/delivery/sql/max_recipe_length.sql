SELECT CAST(max(len(string_split(toppings, ','))) AS INTEGER) AS max_toppings FROM pizza_recipes
