SELECT 'pizza' AS service, order_id AS job_id, runner_id AS courier_id, delivered AS done
FROM parsed_runs
