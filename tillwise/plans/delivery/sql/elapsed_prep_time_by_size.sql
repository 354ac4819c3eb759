SELECT number_pizza, avg(elapsed) AS pizza_time
FROM (
    SELECT DISTINCT order_id, elapsed, count(*) OVER (PARTITION BY order_id) AS number_pizza
    FROM delivered_pairs
)
GROUP BY ALL
