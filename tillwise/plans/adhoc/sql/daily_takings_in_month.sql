SELECT
    order_date,
    CAST(sum(price) AS BIGINT) AS takings,
    CAST(sum(sum(price)) OVER (PARTITION BY last_day(order_date)) AS BIGINT) AS month_takings
FROM sold_dishes
WHERE order_date IS NOT NULL
GROUP BY order_date
