SELECT
    customer_id,
    min(order_date) AS first_visit,
    max(order_date) AS last_visit,
    CAST(max(order_date) - min(order_date) AS INTEGER) AS span_days
FROM restaurant_sales
GROUP BY ALL
