SELECT
    * EXCLUDE (km, minutes),
    CAST(km AS DOUBLE) AS distance_km,
    minutes AS duration_min,
    nullif(nullif(cancellation, ''), 'null') AS reason,
    delivered AND (pickup_at IS NULL OR km IS NULL OR minutes IS NULL) AS unreadable
FROM parsed_runs
