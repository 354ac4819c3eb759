WITH known AS (
    SELECT * FROM restaurant_sales WHERE customer_id IS NOT NULL AND order_date IS NOT NULL
),
lapses AS (
    SELECT customer_id, max(order_date) AS lost_until
    FROM known AS own
    WHERE order_date + 90 < (SELECT max(order_date) FROM restaurant_sales) AND NOT EXISTS (
        SELECT 1 FROM (SELECT DISTINCT customer_id, order_date FROM known)
        WHERE customer_id = own.customer_id AND order_date - own.order_date BETWEEN 1 AND 90
    )
    GROUP BY customer_id
)
SELECT
    customer_id,
    CAST(coalesce(sum(points) FILTER (lost), 0) AS BIGINT) AS lapsed,
    CAST(coalesce(sum(points) FILTER (lost IS NOT TRUE), 0) AS BIGINT) AS balance
FROM (
    SELECT
        customer_id,
        CAST(price AS BIGINT) * if(product_name = 'ember roll', 20, 10) AS points,
        order_date <= lost_until AS lost
    FROM known
    LEFT JOIN menu USING (product_id)
    LEFT JOIN lapses USING (customer_id)
)
GROUP BY ALL
