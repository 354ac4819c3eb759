SELECT date_trunc('hour', pickup_at) AS hour_start, count(DISTINCT order_id) AS pickups
FROM parsed_runs
WHERE delivered
GROUP BY ALL
