SELECT order_id, pickup_time, pickup_at FROM parsed_runs
