WITH trips AS (
    SELECT
        runner_id,
        CAST(km AS DOUBLE) / minutes AS speed,
        row_number() OVER (PARTITION BY runner_id ORDER BY pickup_at, order_id, km, minutes)
            - (count(*) OVER (PARTITION BY runner_id) + 1) / 2 AS from_middle
    FROM parsed_runs
    WHERE runner_id IS NOT NULL AND pickup_at IS NOT NULL AND km > 0 AND minutes > 0
)
SELECT * REPLACE (if(abs(slope) < 1e-12, 0, slope) AS slope)
FROM (
    SELECT
        runner_id,
        count(*) AS deliveries,
        avg(speed) AS mean_speed,
        fsum(speed * from_middle) / nullif(sum(from_middle * from_middle), 0) AS slope
    FROM trips
    GROUP BY runner_id
)
