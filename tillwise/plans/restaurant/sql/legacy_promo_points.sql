WITH promoted_days AS (
    SELECT customer_id, order_date, count(*) AS repeats
    FROM restaurant_sales
    JOIN members USING (customer_id)
    WHERE order_date - join_date BETWEEN 0 AND 6
    GROUP BY ALL
)
SELECT
    customer_id,
    CAST(sum(price * coalesce(repeats * 20, if(product_name <> 'ember roll', 10, 20))) AS BIGINT)
        AS promotion
FROM sold_dishes
LEFT JOIN promoted_days USING (customer_id, order_date)
WHERE customer_id <> ''
GROUP BY ALL
