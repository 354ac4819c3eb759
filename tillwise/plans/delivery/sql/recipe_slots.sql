WITH split AS (
    SELECT pizza_id, items, CAST(max(len(items)) OVER () AS INTEGER) AS max_toppings
    FROM (SELECT pizza_id, string_split(toppings, ',') AS items FROM pizza_recipes)
)
SELECT
    pizza_id,
    'col' || slot AS col_name,
    CASE WHEN items IS NOT NULL THEN coalesce(items[slot], '') END AS item,
    max_toppings
FROM (SELECT *, unnest(generate_series(1, max_toppings)) AS slot FROM split)
