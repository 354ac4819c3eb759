SELECT count(DISTINCT pickup_time) AS pickups FROM runner_orders
