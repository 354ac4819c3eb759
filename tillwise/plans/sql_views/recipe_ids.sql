-- Every id in every recipe.
SELECT pizza_id, try_cast(regexp_replace(item, '[^0-9]', '', 'g') AS BIGINT) AS topping_id
FROM (SELECT pizza_id, unnest(string_split(toppings, ',')) AS item FROM pizza_recipes)
WHERE NOT contains(item, '.') AND topping_id IS NOT NULL
