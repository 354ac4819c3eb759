SELECT customer_id, join_date, order_date, product_id, product_name, price
FROM sold_dishes
JOIN members USING (customer_id)
WHERE order_date < join_date
QUALIFY row_number() OVER (
    PARTITION BY customer_id ORDER BY order_date DESC, product_id, join_date, product_name, price
) = 1
