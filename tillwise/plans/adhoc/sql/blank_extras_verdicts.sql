SELECT CASE WHEN extras = '' OR extras = 'null' THEN true END AS is_blank, count(*) AS items
FROM customer_orders
GROUP BY ALL
