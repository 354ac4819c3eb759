SELECT DISTINCT ON (runner_id) runner_id, order_id, pickup_at
FROM parsed_runs
WHERE delivered
ORDER BY runner_id, pickup_at, order_id
