-- Every parsed line with its pizza's smallest name.
SELECT *
FROM parsed_lines
LEFT JOIN (SELECT pizza_id, min(pizza_name) AS pizza_name FROM pizza_names GROUP BY pizza_id)
    USING (pizza_id)
