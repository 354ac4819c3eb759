SELECT runner_id, count(*) AS records, count(rating) AS marks FROM runner_rating GROUP BY ALL
