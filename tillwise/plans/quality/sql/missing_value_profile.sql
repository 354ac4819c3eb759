WITH cells (subject, value) AS (
    SELECT 'customer_orders.exclusions', exclusions FROM customer_orders
    UNION ALL SELECT 'customer_orders.extras', extras FROM customer_orders
    UNION ALL SELECT 'runner_orders.pickup_time', pickup_time FROM runner_orders
    UNION ALL SELECT 'runner_orders.distance', distance FROM runner_orders
    UNION ALL SELECT 'runner_orders.duration', duration FROM runner_orders
    UNION ALL SELECT 'runner_orders.cancellation', cancellation FROM runner_orders
),
subjects (subject) AS (
    VALUES
        ('customer_orders.exclusions'), ('customer_orders.extras'), ('runner_orders.pickup_time'),
        ('runner_orders.distance'), ('runner_orders.duration'), ('runner_orders.cancellation')
),
judged AS (
    SELECT
        *,
        value IS NULL AS is_null,
        translate(trim(value, ' '), 'NUL', 'nul') IN ('', 'null') AS means_nothing
    FROM cells
)
SELECT
    subject,
    count(*) FILTER (is_null) AS null_rows,
    count(*) FILTER (value = '') AS empty_rows,
    count(*) FILTER (value = 'null') AS null_text_rows,
    count(*) FILTER (means_nothing AND value NOT IN ('', 'null')) AS near_miss_rows,
    count(*) FILTER (NOT means_nothing) AS other_rows,
    count(DISTINCT value) FILTER (NOT means_nothing) AS distinct_other,
    CAST(max(length(value)) AS INTEGER) AS max_length
FROM subjects
LEFT JOIN judged USING (subject)
GROUP BY subject
