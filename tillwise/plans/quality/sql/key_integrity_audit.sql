WITH cells (subject, value) AS (
    SELECT 'members.customer_id', customer_id FROM members
    UNION ALL SELECT 'menu.product_id', product_id FROM menu
    UNION ALL SELECT 'restaurant_sales.product_id', product_id FROM restaurant_sales
    UNION ALL SELECT 'runners.runner_id', runner_id FROM runners
    UNION ALL SELECT 'runner_orders.runner_id', runner_id FROM runner_orders
    UNION ALL SELECT 'runner_orders.order_id', order_id FROM runner_orders
    UNION ALL SELECT 'customer_orders.order_id', order_id FROM customer_orders
    UNION ALL SELECT 'runner_rating.order_id', order_id FROM runner_rating
    UNION ALL SELECT 'customer_orders.pizza_id', pizza_id FROM customer_orders
    UNION ALL SELECT 'pizza_names.pizza_id', pizza_id FROM pizza_names
    UNION ALL SELECT 'pizza_recipes.pizza_id', pizza_id FROM pizza_recipes
    UNION ALL SELECT 'pizza_toppings.topping_id', topping_id FROM pizza_toppings
),
tallies AS (SELECT subject, value, count(*) AS holders FROM cells GROUP BY ALL),
checks (kind, subject, counted_in) AS (
    VALUES
        ('unique', 'menu.product_id', 'menu.product_id'),
        ('unique', 'members.customer_id', 'members.customer_id'),
        ('unique', 'runners.runner_id', 'runners.runner_id'),
        ('unique', 'runner_orders.order_id', 'runner_orders.order_id'),
        ('unique', 'pizza_names.pizza_id', 'pizza_names.pizza_id'),
        ('unique', 'pizza_recipes.pizza_id', 'pizza_recipes.pizza_id'),
        ('unique', 'pizza_toppings.topping_id', 'pizza_toppings.topping_id'),
        ('reference', 'restaurant_sales.product_id', 'menu.product_id'),
        ('reference', 'customer_orders.pizza_id', 'pizza_names.pizza_id'),
        ('reference', 'customer_orders.order_id', 'runner_orders.order_id'),
        ('reference', 'runner_orders.order_id', 'customer_orders.order_id'),
        ('reference', 'runner_orders.runner_id', 'runners.runner_id'),
        ('reference', 'runner_rating.order_id', 'runner_orders.order_id')
),
judged AS (
    SELECT
        kind,
        checks.subject,
        cells.subject IS NOT NULL AS is_row,
        cells.value,
        cells.value IS NOT NULL AND if(kind = 'unique', holders > 1, holders IS NULL) AS bad
    FROM checks
    LEFT JOIN cells ON cells.subject = checks.subject
    LEFT JOIN tallies ON tallies.subject = counted_in AND tallies.value = cells.value
)
SELECT
    kind,
    subject,
    count(*) FILTER (is_row) AS total_rows,
    count(*) FILTER (is_row AND value IS NULL) AS null_rows,
    count(*) FILTER (bad) AS bad_rows,
    count(DISTINCT value) FILTER (bad) AS bad_values
FROM judged
GROUP BY kind, subject
