SELECT items, count(*) AS orders FROM order_starts GROUP BY ALL
