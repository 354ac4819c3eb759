SELECT mod_topping, count(*) AS quantity
FROM ingredient_copies
JOIN parsed_runs USING (order_id)
WHERE delivered
GROUP BY ALL
ORDER BY quantity DESC, mod_topping
