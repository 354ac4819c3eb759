SELECT order_id, runner_id, minutes
FROM parsed_runs
WHERE delivered
QUALIFY minutes = max(minutes) OVER ()
