SELECT *, (delivered * 20000 // assigned + 1) // 2 / 100 AS percent_success
FROM (
    SELECT runner_id, count(*) AS assigned, count(*) FILTER (run.delivered) AS delivered
    FROM parsed_runs AS run
    GROUP BY runner_id
)
WHERE runner_id IS NOT NULL AND delivered > 0
