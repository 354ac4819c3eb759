SELECT order_id, runner_id, field, value
FROM runner_orders
UNPIVOT INCLUDE NULLS (value FOR field IN (pickup_time, distance, duration, cancellation))
