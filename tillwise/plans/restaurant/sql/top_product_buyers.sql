SELECT customer_id, count(*) AS purchases
FROM (
    SELECT *
    FROM (SELECT *, count(*) OVER (PARTITION BY product_id) AS sold FROM restaurant_sales)
    WHERE product_id IS NOT NULL
    QUALIFY rank() OVER (ORDER BY sold DESC, product_id) = 1
)
GROUP BY ALL
