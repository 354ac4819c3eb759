SELECT
    ['month,pizza,runner', 'month,pizza', 'month,runner', 'month', 'pizza,runner', 'pizza',
        'runner', 'all'][1 + grouping(order_month, pizza_id, runner_id)] AS grouped_by,
    order_month,
    pizza_id,
    runner_id,
    count(*) AS items,
    count(DISTINCT order_id) AS orders,
    count(DISTINCT customer_id) AS customers,
    CAST(coalesce(sum(price), 0) AS BIGINT) AS revenue
FROM (
    SELECT
        *,
        CAST(date_trunc('month', order_time) AS DATE) AS order_month,
        if(pizza_id = 1, 12, 10) AS price
    FROM customer_orders
    JOIN runner_orders USING (order_id)
    WHERE pickup_time <> 'null'
)
GROUP BY CUBE (order_month, pizza_id, runner_id)
