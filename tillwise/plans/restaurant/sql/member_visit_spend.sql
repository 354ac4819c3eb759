SELECT
    CAST(visit_no AS INTEGER) AS visit_no,
    count(DISTINCT customer_id) AS members,
    CAST(coalesce(sum(price), 0) AS BIGINT) AS total_spent
FROM (
    SELECT *, dense_rank() OVER (PARTITION BY customer_id ORDER BY order_date) AS visit_no
    FROM restaurant_sales
    JOIN first_enrolments USING (customer_id)
    LEFT JOIN menu USING (product_id)
    WHERE order_date >= join_date
)
GROUP BY ALL
