SELECT
    customer_id,
    (sum(minutes) * 200 // nullif(count(minutes), 0) + 1) // 2 / 100 AS delivery_time_min
FROM (SELECT DISTINCT customer_id, order_id, runner_id, minutes FROM delivered_pairs)
GROUP BY ALL
