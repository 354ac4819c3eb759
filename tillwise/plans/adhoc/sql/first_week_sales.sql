SELECT *
FROM restaurant_sales
JOIN (
    SELECT
        customer_id,
        order_date,
        count(*) AS open_intervals,
        CAST(min(order_date - join_date) AS INTEGER) AS days_since_start
    FROM (SELECT DISTINCT customer_id, order_date FROM restaurant_sales)
    JOIN members USING (customer_id)
    WHERE order_date - join_date BETWEEN 0 AND 6
    GROUP BY customer_id, order_date
) USING (customer_id, order_date)
