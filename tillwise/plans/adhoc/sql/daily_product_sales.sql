SELECT order_date, product_id, count(*) AS sales FROM restaurant_sales GROUP BY ALL
