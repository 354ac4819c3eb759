SELECT runner_id, count(*) AS delivered
FROM parsed_runs AS run
WHERE run.delivered
GROUP BY runner_id
