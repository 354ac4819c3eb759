SELECT runner_id, avg(rating) AS mean_rating FROM runner_rating GROUP BY ALL
