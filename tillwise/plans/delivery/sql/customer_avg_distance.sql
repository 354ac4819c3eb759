SELECT
    customer_id,
    sign(sum(km)) * ((CAST(abs(sum(km)) * 200 AS BIGINT) // nullif(count(km), 0) + 1) // 2) / 100
        AS avg_distance_km
FROM (SELECT DISTINCT customer_id, order_id, runner_id, km FROM delivered_pairs)
GROUP BY ALL
