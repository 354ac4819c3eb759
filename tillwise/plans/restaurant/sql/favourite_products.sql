SELECT customer_id, product_id
FROM restaurant_sales
WHERE customer_id IS NOT NULL
GROUP BY customer_id, product_id
QUALIFY count(product_id) = max(count(product_id)) OVER (PARTITION BY customer_id)
