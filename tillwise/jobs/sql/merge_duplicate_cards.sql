WITH cards AS (
    SELECT customer_id, (SELECT count(*) FROM restaurant_sales WHERE customer_id = card.customer_id) AS sales
    FROM (SELECT customer_id FROM restaurant_sales UNION SELECT customer_id FROM members) AS card
    WHERE customer_id IS NOT NULL
),
mapped AS (
    SELECT customer_id, first_value(customer_id) OVER same_customer AS main_id, sales
    FROM cards
    WINDOW same_customer AS (
        PARTITION BY translate(
            trim(customer_id, ' '), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ'
        )
        ORDER BY sales DESC, customer_id
    )
),
bought AS (
    SELECT main_id, count(sale.customer_id) AS merged_sales, count(DISTINCT order_date) AS visit_days
    FROM mapped
    LEFT JOIN restaurant_sales AS sale USING (customer_id)
    GROUP BY main_id
),
joined AS (
    SELECT main_id, min(join_date) AS join_date
    FROM mapped
    LEFT JOIN members USING (customer_id)
    GROUP BY main_id
)
SELECT * FROM mapped JOIN bought USING (main_id) JOIN joined USING (main_id)
