WITH everyone AS (
    SELECT customer_id FROM restaurant_sales UNION SELECT customer_id FROM members
),
visits AS (
    SELECT customer_id AS visitor, count(DISTINCT order_date) AS days
    FROM restaurant_sales
    GROUP BY ALL
)
SELECT
    everyone.customer_id,
    join_date,
    coalesce(days, 0) AS visit_days,
    CAST(sum(price) AS BIGINT) AS total_spent,
    CAST(sum(regular_points) AS BIGINT) AS points,
    first(product_name ORDER BY order_date, product_id, product_name) AS first_product,
    count(*) FILTER (order_date < join_date) AS premember_items,
    CAST(sum(price) FILTER (order_date < join_date) AS BIGINT) AS premember_spent
FROM everyone
LEFT JOIN first_enrolments AS enrolled ON enrolled.customer_id = everyone.customer_id
LEFT JOIN visits ON visitor IS NOT DISTINCT FROM everyone.customer_id
LEFT JOIN sold_dishes AS dish ON dish.customer_id IS NOT DISTINCT FROM everyone.customer_id
GROUP BY everyone.customer_id, join_date, days
