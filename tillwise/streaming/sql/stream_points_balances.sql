SELECT
    customer_id,
    CAST(coalesce(sum(promoted_points), 0) AS BIGINT) AS points,
    max(order_date) AS last_order_date
FROM sold_dishes
WHERE customer_id IS NOT NULL
GROUP BY ALL
