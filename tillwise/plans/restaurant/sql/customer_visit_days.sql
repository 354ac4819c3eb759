SELECT customer_id, count(DISTINCT order_date) AS visit_days
FROM restaurant_sales
GROUP BY ALL
