SELECT
    customer_id,
    first(product_name ORDER BY order_date, product_id, product_name) AS product_name
FROM sold_dishes
GROUP BY customer_id
