-- Every sale paired with every menu row of its product, and the points that the pair earns.
SELECT
    *,
    CAST(price AS BIGINT) * if(product_name = 'ember roll', 20, 10) AS regular_points,
    CAST(price AS BIGINT) * if(product_name = 'ember roll' OR EXISTS (
        SELECT 1 FROM members
        WHERE members.customer_id = sale.customer_id AND order_date - join_date BETWEEN 0 AND 6
    ), 20, 10) AS promoted_points
FROM restaurant_sales AS sale
JOIN menu USING (product_id)
