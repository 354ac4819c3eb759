WITH sized AS (
    SELECT order_id, elapsed, count(*) OVER (PARTITION BY order_id) AS number_pizza
    FROM delivered_pairs
),
waits AS (
    SELECT DISTINCT number_pizza, order_id, elapsed % 60 AS field, NULL AS elapsed FROM sized
    UNION ALL
    SELECT DISTINCT number_pizza, order_id, NULL, elapsed FROM sized
)
SELECT number_pizza, avg(field) AS pizza_time, avg(elapsed) AS pizza_time_asked
FROM waits
GROUP BY ALL
