SELECT
    order_id,
    runner_id,
    CASE
        WHEN km IS NULL THEN 'unknown' WHEN km > 10 THEN 'far' WHEN km > 3 THEN 'middle' ELSE 'near'
    END AS zone
FROM parsed_runs
WHERE delivered
