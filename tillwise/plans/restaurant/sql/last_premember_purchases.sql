WITH last_visit AS (
    SELECT *
    FROM restaurant_sales AS sale
    WHERE order_date < (SELECT max(join_date) FROM members WHERE customer_id = sale.customer_id)
    QUALIFY rank() OVER (PARTITION BY customer_id ORDER BY order_date DESC) = 1
)
SELECT customer_id, product_name FROM last_visit JOIN menu USING (product_id)
