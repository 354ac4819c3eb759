SELECT count(DISTINCT pickup_time) AS pickups FROM parsed_runs WHERE delivered
