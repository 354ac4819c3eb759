SELECT
    runner_id,
    sign(sum(km)) * ((CAST(abs(sum(km)) * 200 AS BIGINT) // nullif(count(km), 0) + 1) // 2) / 100
        AS mean_km
FROM parsed_runs
WHERE delivered
GROUP BY ALL
