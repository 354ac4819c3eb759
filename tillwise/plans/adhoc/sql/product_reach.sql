SELECT product_id, count(DISTINCT customer_id) AS customers FROM restaurant_sales GROUP BY ALL
