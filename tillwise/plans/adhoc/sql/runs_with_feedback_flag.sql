SELECT order_id, runner_id, EXISTS (
    SELECT 1 FROM runner_rating
    WHERE order_id = run.order_id AND runner_id = run.runner_id AND rating IS NOT NULL
) AS is_rated
FROM runner_orders AS run
