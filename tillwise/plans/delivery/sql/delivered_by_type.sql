SELECT pizza_name, count(*) AS items
FROM delivered_pairs
LEFT JOIN pizza_names USING (pizza_id)
GROUP BY ALL
