-- Every run, with whether it was delivered and its readable values.
SELECT
    * EXCLUDE (bare_distance),
    coalesce(pickup_time <> 'null', false) AS delivered,
    CASE
        WHEN regexp_full_match(pickup_time, '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d')
            AND pickup_time >= '0001'
        THEN try_cast(pickup_time AS TIMESTAMP)
    END AS pickup_at,
    CASE
        WHEN regexp_full_match(bare_distance, '[+-]?(\d+\.?\d*|\.\d+)')
        THEN try_cast(bare_distance AS DECIMAL(12, 2))
    END AS km,
    try_cast(regexp_replace(duration, '[^0-9]', '', 'g') AS BIGINT) AS minutes
FROM (
    SELECT *, trim(regexp_replace(distance, '[A-Za-z]', '', 'g'), ' ') AS bare_distance
    FROM runner_orders
)
