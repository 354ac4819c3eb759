SELECT
    order_id,
    customer_id,
    concat(
        pizza_name,
        ': ',
        string_agg(
            if(copies = 1, '', copies || 'x') || mod_topping, ' , '
            ORDER BY lower(mod_topping), mod_topping
        )
    ) AS ingredient_list
FROM (SELECT *, count(*) AS copies FROM ingredient_copies GROUP BY ALL)
GROUP BY order_id, rnum, customer_id, pizza_name
