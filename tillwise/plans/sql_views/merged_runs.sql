-- The runs after each order's latest valid change.
WITH winners AS (
    SELECT *
    FROM runner_order_changes
    WHERE order_id IS NOT NULL AND changed_at IS NOT NULL AND change_kind IN ('upsert', 'delete')
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY changed_at DESC, change_id DESC) = 1
)
SELECT * FROM runner_orders ANTI JOIN winners USING (order_id)
UNION ALL
SELECT order_id, runner_id, pickup_time, distance, duration, cancellation
FROM winners
WHERE change_kind = 'upsert'
