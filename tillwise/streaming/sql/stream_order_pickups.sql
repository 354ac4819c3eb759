WITH outcomes AS (
    SELECT
        order_id,
        if(bool_or(delivered), 'delivered', 'cancelled') AS outcome,
        min(pickup_at) AS pickup_at
    FROM parsed_runs
    WHERE order_id IS NOT NULL
    GROUP BY order_id
)
SELECT
    order_id,
    coalesce(items, 0) AS items,
    order_time,
    coalesce(outcome, 'waiting') AS status,
    pickup_at,
    (epoch_us(pickup_at) - epoch_us(order_time)) // 60000000 AS wait_min
FROM order_starts
FULL JOIN outcomes USING (order_id)
