SELECT CAST(date_trunc('month', order_time) AS DATE) AS month, count(*) AS items
FROM customer_orders
GROUP BY ALL
