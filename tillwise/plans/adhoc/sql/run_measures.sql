SELECT order_id, CAST(km AS DOUBLE) AS km, minutes FROM parsed_runs
