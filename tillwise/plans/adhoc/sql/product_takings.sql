SELECT product_id, CAST(sum(price) AS BIGINT) AS takings FROM sold_dishes GROUP BY ALL
