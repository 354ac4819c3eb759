-- Every line with its costs at the default prices.
SELECT
    order_id,
    customer_id,
    rnum,
    if(pizza_id = 1, 12, 10) AS list_price,
    if(pizza_id IN (SELECT pizza_id FROM pizza_names WHERE pizza_name = 'Forge Feast'), 12, 10)
        AS base_cost,
    CAST(len(extra_list) AS INTEGER) AS extra_cost,
    CAST(list_contains(extra_list, 4) AS INTEGER) AS surcharge
FROM parsed_lines
