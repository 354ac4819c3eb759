SELECT * FROM runner_orders WHERE pickup_time <> 'null'
