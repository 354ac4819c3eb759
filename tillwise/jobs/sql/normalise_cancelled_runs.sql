SELECT * REPLACE (
    nullif(run.pickup_time, 'null') AS pickup_time,
    nullif(run.distance, 'null') AS distance,
    nullif(run.duration, 'null') AS duration,
    CASE
        WHEN run.cancellation NOT IN ('', 'null') THEN run.cancellation
        WHEN run.pickup_time = 'null' THEN 'Reason not given'
    END AS cancellation
)
FROM runner_orders AS run
