SELECT customer_id, order_date, product_id, product_name, price
FROM sold_dishes
WHERE price > 20 AND product_name <> 'ember roll' AND order_date >= DATE '2021-01-01'
