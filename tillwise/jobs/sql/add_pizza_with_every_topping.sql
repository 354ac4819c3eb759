WITH everything AS (
    SELECT 3, coalesce(string_agg(topping_id, ', ' ORDER BY topping_id), '') FROM topping_labels
)
SELECT pizza_id, pizza_name, toppings
FROM (FROM pizza_names UNION ALL SELECT 3, 'Supreme')
LEFT JOIN (FROM pizza_recipes UNION ALL FROM everything) USING (pizza_id)
