SELECT
    row_number() OVER (
        ORDER BY customer_id NULLS LAST, order_date DESC NULLS FIRST, product_id NULLS LAST
    ) AS row_no,
    *
FROM restaurant_sales
