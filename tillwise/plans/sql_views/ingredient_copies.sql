-- Every copy of an ingredient on a line, with a nameless one for a line without a usable recipe.
SELECT order_id, customer_id, rnum, pizza_name, topping_name AS mod_topping
FROM used_toppings
WHERE topping_name IS DISTINCT FROM ''
UNION ALL
SELECT order_id, customer_id, rnum, pizza_name, NULL
FROM titled_lines
ANTI JOIN (SELECT pizza_id FROM recipe_ids JOIN topping_labels USING (topping_id)) USING (pizza_id)
