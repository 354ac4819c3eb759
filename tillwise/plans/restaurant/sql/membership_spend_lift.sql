SELECT *, spent_after - spent_before AS spend_change
FROM (
    SELECT
        customer_id,
        join_date,
        count(DISTINCT order_date) FILTER (day BETWEEN -28 AND -1) AS visits_before,
        count(DISTINCT order_date) FILTER (day BETWEEN 0 AND 27) AS visits_after,
        CAST(coalesce(sum(price) FILTER (day BETWEEN -28 AND -1), 0) AS BIGINT) AS spent_before,
        CAST(coalesce(sum(price) FILTER (day BETWEEN 0 AND 27), 0) AS BIGINT) AS spent_after
    FROM (
        SELECT *, order_date - join_date AS day
        FROM first_enrolments
        LEFT JOIN restaurant_sales USING (customer_id)
        LEFT JOIN menu USING (product_id)
    )
    GROUP BY customer_id, join_date
)
