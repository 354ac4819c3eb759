SELECT cancellation, count(*) AS runs
FROM runner_orders
WHERE cancellation NOT IN ('', 'null')
GROUP BY ALL
