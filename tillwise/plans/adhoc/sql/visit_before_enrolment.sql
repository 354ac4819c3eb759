SELECT customer_id, join_date, order_date, product_id, count(*) AS sales
FROM (SELECT DISTINCT * FROM members)
JOIN restaurant_sales USING (customer_id)
WHERE order_date < join_date
GROUP BY customer_id, join_date, order_date, product_id
QUALIFY rank() OVER (PARTITION BY customer_id, join_date ORDER BY order_date DESC) = 1
