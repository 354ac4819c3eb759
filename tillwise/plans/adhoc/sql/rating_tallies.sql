SELECT runner_id, rating, count(*) AS times
FROM runner_rating
GROUP BY ALL
ORDER BY runner_id NULLS LAST, rating DESC NULLS FIRST
