SELECT * FROM runner_orders WHERE pickup_time IS DISTINCT FROM 'null'
