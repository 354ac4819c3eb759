SELECT members.*, visit.order_date, visit.product_id
FROM members
LEFT JOIN LATERAL (
    SELECT order_date, product_id
    FROM restaurant_sales
    WHERE customer_id = members.customer_id AND order_date >= join_date
    ORDER BY order_date, product_id
    LIMIT 1
) AS visit ON true
