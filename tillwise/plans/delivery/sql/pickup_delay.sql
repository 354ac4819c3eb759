SELECT runner_id, avg((epoch_us(pickup_at) - epoch_us(order_time)) // 60000000) AS pickup_avg_min
FROM (SELECT DISTINCT order_id, runner_id, pickup_at FROM parsed_runs WHERE delivered)
JOIN order_starts USING (order_id)
GROUP BY ALL
