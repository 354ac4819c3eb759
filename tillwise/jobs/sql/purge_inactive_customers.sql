WITH inactive AS (
    SELECT customer_id FROM customer_orders GROUP BY ALL HAVING max(order_time) < DATE '2021-01-01'
),
kept AS (
    SELECT * FROM customer_orders ANTI JOIN inactive USING (customer_id)
),
emptied AS (
    SELECT order_id FROM customer_orders EXCEPT SELECT order_id FROM kept
)
SELECT
    order_id,
    count(*) FILTER (kind = 'line') AS items,
    count(*) FILTER (kind = 'run') AS runs,
    count(*) FILTER (kind = 'rating') AS ratings,
    count(*) FILTER (kind = 'change') AS changes
FROM (
    SELECT order_id, 'line' AS kind FROM kept
    UNION ALL SELECT order_id, 'run' FROM runner_orders
    UNION ALL SELECT order_id, 'rating' FROM runner_rating
    UNION ALL SELECT order_id, 'change' FROM runner_order_changes
)
ANTI JOIN emptied USING (order_id)
GROUP BY order_id
