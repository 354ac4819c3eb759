SELECT customer_id, max(that_day) AS largest_visit, count(*) AS sales
FROM (
    SELECT *, count(*) OVER (PARTITION BY customer_id, order_date) AS that_day FROM restaurant_sales
)
GROUP BY ALL
