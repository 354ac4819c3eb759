SELECT
    *,
    (
        SELECT count(*) FROM restaurant_sales
        WHERE customer_id = members.customer_id AND order_date < join_date
    ) AS sales_before,
    (
        SELECT count(*) FROM restaurant_sales
        WHERE customer_id = members.customer_id AND order_date >= join_date
    ) AS sales_since
FROM members
