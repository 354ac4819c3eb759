-- Every distinct combination of a line's, a delivered run's and a rating's values.
SELECT DISTINCT
    customer_id,
    order_id,
    runner_id,
    rating,
    pair.order_time,
    pickup_at AS pickup_time,
    elapsed % 60 AS time_btw_order_pickup,
    elapsed AS elapsed_min,
    minutes AS duration,
    CAST(km AS DOUBLE) AS distance,
    sign(km) * ((CAST(abs(km) * 200 AS BIGINT) // nullif(minutes, 0) + 1) // 2) / 100 AS km_per_min,
    items AS number_pizza
FROM delivered_pairs AS pair
JOIN order_starts USING (order_id)
LEFT JOIN runner_rating USING (order_id, runner_id)
