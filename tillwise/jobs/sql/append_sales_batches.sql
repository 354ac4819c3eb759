SELECT * FROM restaurant_sales
UNION ALL
SELECT typed[1], try_cast(typed[2] AS DATE), try_cast(typed[3] AS BIGINT)
FROM checked_feed
WHERE target = 'restaurant_sales' AND status = 'loaded'
