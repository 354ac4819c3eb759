SELECT
    order_id,
    runner_id,
    pickup_at AS pickup_time,
    CAST(km AS DOUBLE) AS distance,
    minutes AS duration,
    cancellation
FROM parsed_runs
