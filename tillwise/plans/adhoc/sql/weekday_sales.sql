SELECT rpad(lower(dayname(order_date)), 9, ' ') AS weekday, count(*) AS sales
FROM restaurant_sales
GROUP BY ALL
