SELECT
    customer_id,
    first(product_name ORDER BY order_date, product_id, product_name) AS product_name
FROM sold_dishes
JOIN members USING (customer_id)
WHERE order_date >= join_date
GROUP BY customer_id
