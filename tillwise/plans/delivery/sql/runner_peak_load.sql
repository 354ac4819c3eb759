WITH trips AS (
    SELECT runner_id, pickup_at, CAST(coalesce(minutes, 0) AS HUGEINT) * 60 AS seconds
    FROM (SELECT DISTINCT * FROM parsed_runs)
    WHERE runner_id IS NOT NULL AND pickup_at IS NOT NULL
)
SELECT
    runner_id,
    CAST(pickup_at AS DATE) AS pickup_date,
    count(*) AS deliveries,
    max((
        SELECT count(*) FROM trips
        WHERE runner_id = own.runner_id
            AND pickup_at <= own.pickup_at
            AND (pickup_at = own.pickup_at OR date_sub('second', pickup_at, own.pickup_at) < seconds)
    )) AS peak_load,
    count(*) FILTER (seconds = 0) AS unmeasured
FROM trips AS own
GROUP BY runner_id, pickup_date
