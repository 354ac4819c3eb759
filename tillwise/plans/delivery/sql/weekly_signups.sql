SELECT printf('%02d', (dayofyear(registration_date) - 1) // 7 + 1) AS weekly, count(*) AS signups
FROM runners
GROUP BY ALL
