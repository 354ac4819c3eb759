WITH best AS (
    SELECT product_id, count(*) AS purchases
    FROM restaurant_sales
    WHERE product_id IS NOT NULL
    GROUP BY ALL
    ORDER BY purchases DESC, product_id
    LIMIT 1
)
SELECT product_name, purchases FROM best JOIN menu USING (product_id)
