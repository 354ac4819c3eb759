SELECT customer_id, CAST(sum(price) AS BIGINT) AS total_spent
FROM sold_dishes
GROUP BY ALL
ORDER BY total_spent DESC NULLS LAST, customer_id
LIMIT 10
