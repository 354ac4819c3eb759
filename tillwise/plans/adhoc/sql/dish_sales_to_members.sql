SELECT product_name, count(*) AS sales, count(*) FILTER (order_date >= join_date) AS member_sales
FROM sold_dishes
LEFT JOIN first_enrolments USING (customer_id)
GROUP BY product_name
