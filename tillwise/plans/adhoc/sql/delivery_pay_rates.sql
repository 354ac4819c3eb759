SELECT order_id, CAST(km * 0.30 AS DOUBLE) AS pay, pay * 60 / nullif(minutes, 0) AS pay_per_hour
FROM parsed_runs
WHERE delivered
