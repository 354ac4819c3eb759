SELECT
    order_id,
    coalesce(array_to_string(
        [note FOR note IN [distance, duration, cancellation] IF note NOT IN ('', 'null')], ', '
    ), '') AS notes
FROM runner_orders
