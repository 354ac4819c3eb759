SELECT customer_id, count(*) AS items, CAST(sum(price) AS BIGINT) AS total_spent
FROM sold_dishes
GROUP BY ALL
ORDER BY total_spent / items DESC NULLS LAST, customer_id
