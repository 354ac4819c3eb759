SELECT
    runner_id,
    order_id,
    sign(km) * ((CAST(abs(km) * 200 AS BIGINT) // nullif(minutes, 0) + 1) // 2) / 100 AS km_per_min
FROM parsed_runs
WHERE delivered
