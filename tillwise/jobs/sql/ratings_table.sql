SELECT
    *,
    CASE
        WHEN NOT EXISTS (
            SELECT 1 FROM parsed_runs WHERE order_id = mark.order_id AND runner_id = mark.runner_id
        ) THEN 'no_run'
        WHEN rating IS NULL THEN 'unrated'
        WHEN rating NOT BETWEEN 1 AND 5 THEN 'out_of_range'
        WHEN NOT EXISTS (
            SELECT 1 FROM parsed_runs
            WHERE order_id = mark.order_id AND runner_id = mark.runner_id AND delivered
        ) THEN 'not_delivered'
        ELSE 'ok'
    END AS finding
FROM runner_rating AS mark
