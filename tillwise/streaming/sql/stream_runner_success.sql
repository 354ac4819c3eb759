SELECT *, (delivered * 20000 // assigned + 1) // 2 / 100 AS percent_success
FROM (
    SELECT
        runner_id,
        count(DISTINCT order_id) AS assigned,
        count(DISTINCT order_id) FILTER (run.delivered) AS delivered
    FROM parsed_runs AS run
    WHERE order_id IS NOT NULL AND runner_id IS NOT NULL
    GROUP BY runner_id
)
