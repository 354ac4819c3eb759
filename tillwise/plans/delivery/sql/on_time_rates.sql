SELECT *, (on_time * 20000 // deliveries + 1) // 2 / 100 AS percent_on_time
FROM (
    SELECT
        rpad(lower(dayname(order_time)), 9, ' ') AS weekday,
        CAST(hour(order_time) AS INTEGER) AS hour_of_day,
        count(*) AS deliveries,
        count(*) FILTER (
            epoch_us(pickup_at) - epoch_us(order_time) <= (45 - CAST(minutes AS HUGEINT)) * 60000000
        ) AS on_time
    FROM (SELECT DISTINCT * FROM parsed_runs)
    JOIN order_starts USING (order_id)
    WHERE pickup_at >= order_time AND minutes IS NOT NULL
    GROUP BY ALL
)
