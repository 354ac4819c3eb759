WITH observations AS (
    SELECT items AS x, (epoch_us(min(pickup_at)) - epoch_us(order_time)) / 60000000 AS y
    FROM order_starts
    JOIN parsed_runs USING (order_id)
    WHERE order_time IS NOT NULL AND pickup_at IS NOT NULL
    GROUP BY order_id, items, order_time
)
SELECT
    count(*) AS orders,
    CASE WHEN min(x) < max(x) THEN regr_intercept(y, x) END AS intercept_min,
    CASE WHEN min(x) < max(x) THEN regr_slope(y, x) END AS min_per_pizza,
    CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN corr(y, x) END AS correlation
FROM observations
