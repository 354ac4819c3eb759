SELECT item, count(*) AS times
FROM (SELECT unnest(string_split(extras, ',')) AS item FROM customer_orders)
GROUP BY ALL
