SELECT * FROM restaurant_sales JOIN menu USING (product_id)
