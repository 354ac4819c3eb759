SELECT
    CAST(order_time AS DATE) AS order_date,
    count(*) AS items,
    CAST(sum(pairs) AS BIGINT) AS delivered_items,
    CAST(sum(pairs * if(pizza_id = 1, 12, 10)) AS BIGINT) AS revenue
FROM (
    SELECT *, (
        SELECT count(*) FROM merged_runs WHERE order_id = line.order_id AND pickup_time <> 'null'
    ) AS pairs
    FROM customer_orders AS line
)
GROUP BY ALL
