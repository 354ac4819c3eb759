SELECT customer_id, count(*) AS items, CAST(sum(price) AS BIGINT) AS total_spent
FROM sold_dishes
JOIN members USING (customer_id)
WHERE order_date < join_date
GROUP BY ALL
