SELECT customer_id, string_agg(DISTINCT product_name, ', ' ORDER BY product_name) AS dishes
FROM sold_dishes
GROUP BY ALL
