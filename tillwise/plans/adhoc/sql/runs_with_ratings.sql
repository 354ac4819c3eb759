SELECT order_id, runner_id, pickup_time, rating
FROM runner_orders
LEFT JOIN (SELECT DISTINCT * FROM runner_rating) USING (order_id, runner_id)
