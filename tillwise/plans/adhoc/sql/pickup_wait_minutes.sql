SELECT
    order_id,
    (epoch_us(pickup_at) - epoch_us(order_time)) // 60000000 AS elapsed_min,
    elapsed_min % 60 AS minute_field
FROM parsed_runs
JOIN order_starts USING (order_id)
WHERE delivered
