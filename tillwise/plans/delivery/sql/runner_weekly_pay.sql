SELECT
    runner_id,
    CAST(pickup_at AS DATE) - CAST((isodow(pickup_at) + 2) % 7 AS INTEGER) AS week_start,
    count(*) AS deliveries,
    count(*) - count(km) AS unpriced,
    CAST(coalesce(sum(km), 0) AS DOUBLE) AS total_km,
    CAST(round(coalesce(sum(km), 0) * 0.30, 2) AS DOUBLE) AS pay
FROM (SELECT DISTINCT * FROM parsed_runs)
WHERE delivered AND runner_id IS NOT NULL
GROUP BY ALL
