WITH mentioned AS (
    SELECT pizza_id, topping_id, bool_or(standard) AS in_recipe
    FROM (
        SELECT pizza_id, topping_id, true AS standard FROM recipe_ids
        UNION ALL
        SELECT pizza_id, topping_id, false FROM change_items
    )
    GROUP BY ALL
)
SELECT *, excluded / items AS excluded_share, added / items AS added_share
FROM (
    SELECT
        pizza_id,
        topping_id,
        in_recipe,
        count(*) AS items,
        count(*) FILTER (list_contains(excluded_list, topping_id)) AS excluded,
        count(*) FILTER (list_contains(extra_list, topping_id)) AS added
    FROM mentioned
    JOIN parsed_lines USING (pizza_id)
    GROUP BY pizza_id, topping_id, in_recipe
)
