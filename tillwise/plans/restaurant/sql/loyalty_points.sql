SELECT customer_id, CAST(sum(regular_points) AS BIGINT) AS points
FROM sold_dishes
GROUP BY ALL
