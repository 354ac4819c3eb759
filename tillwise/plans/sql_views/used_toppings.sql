-- Every copy of a known topping that goes on a line.
SELECT *
FROM (
    SELECT line.*, recipe.topping_id
    FROM titled_lines AS line
    JOIN recipe_ids AS recipe USING (pizza_id)
    UNION ALL
    SELECT *, unnest(extra_list) FROM titled_lines
)
JOIN topping_labels USING (topping_id)
WHERE NOT list_contains(excluded_list, topping_id)
