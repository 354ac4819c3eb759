-- Every id in either list of every line.
SELECT * FROM (
    SELECT order_id, rnum, 'exclusion' AS kind,
        CAST(generate_subscripts(excluded_slots, 1) AS INTEGER) AS slot,
        pizza_id, unnest(excluded_slots) AS topping_id
    FROM parsed_lines
    UNION ALL
    SELECT order_id, rnum, 'extra', CAST(generate_subscripts(extra_slots, 1) AS INTEGER),
        pizza_id, unnest(extra_slots)
    FROM parsed_lines
)
WHERE topping_id IS NOT NULL
