SELECT order_id, runner_id, (epoch_us(pickup_at) - epoch_us(order_time)) / 1000000 AS wait_sec
FROM parsed_runs
JOIN order_starts USING (order_id)
WHERE delivered
