SELECT pizza_id, pizza_name, toppings
FROM (FROM pizza_names UNION ALL SELECT 3, 'Supreme')
LEFT JOIN (FROM pizza_recipes UNION ALL SELECT 1, '1, 2, 3, 4, 5, 6, 7, 8, 9, 10, 11, 12')
    USING (pizza_id)
