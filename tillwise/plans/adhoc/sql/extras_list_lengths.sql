SELECT CAST(len(string_split(extras, ',')) AS INTEGER) AS list_length, count(*) AS items
FROM customer_orders
GROUP BY ALL
