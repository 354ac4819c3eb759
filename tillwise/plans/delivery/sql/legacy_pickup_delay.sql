SELECT runner_id, avg(elapsed % 60) AS pickup_avg_min
FROM delivered_pairs
GROUP BY ALL
