SELECT *
FROM restaurant_sales
WHERE customer_id IS NOT NULL AND (order_date IS NULL OR product_id IS NULL)
