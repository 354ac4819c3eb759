SELECT topping_name, count(*) AS times
FROM change_items
JOIN pizza_toppings USING (topping_id)
WHERE kind = 'exclusion'
GROUP BY ALL
ORDER BY times DESC, topping_name
LIMIT 1
