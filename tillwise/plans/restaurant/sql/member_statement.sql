SELECT customer_id, CAST(sum(promoted_points) AS BIGINT) AS points
FROM sold_dishes
SEMI JOIN members USING (customer_id)
WHERE order_date <= DATE '2021-01-31'
GROUP BY ALL
