SELECT
    customer_id,
    CAST(sum(if(isodow(order_date) >= 6, price, 0)) AS BIGINT) AS weekend_spent,
    CAST(sum(if(isodow(order_date) <= 5, price, 0)) AS BIGINT) AS workday_spent
FROM sold_dishes
GROUP BY ALL
