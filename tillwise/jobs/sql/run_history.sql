WITH versions AS (
    SELECT
        *,
        row_number() OVER in_order AS version,
        lead(changed_at) OVER in_order AS valid_to,
        change_kind = 'upsert' AS has_run
    FROM (SELECT DISTINCT * FROM runner_order_changes)
    WHERE order_id IS NOT NULL AND changed_at IS NOT NULL AND change_kind IN ('upsert', 'delete')
    WINDOW in_order AS (PARTITION BY order_id ORDER BY changed_at, change_id)
)
SELECT
    run.*,
    CAST(0 AS BIGINT) AS version,
    'original' AS kind,
    CAST(NULL AS BIGINT) AS change_id,
    CAST(NULL AS TIMESTAMP) AS valid_from,
    changed_at AS valid_to,
    changed_at IS NULL AS is_current
FROM runner_orders AS run
LEFT JOIN (SELECT order_id, changed_at FROM versions WHERE version = 1) USING (order_id)
UNION ALL
SELECT
    order_id,
    if(has_run, runner_id, NULL),
    if(has_run, pickup_time, NULL),
    if(has_run, distance, NULL),
    if(has_run, duration, NULL),
    if(has_run, cancellation, NULL),
    version,
    change_kind,
    change_id,
    changed_at,
    valid_to,
    has_run AND valid_to IS NULL
FROM versions
