SELECT printf('%02d', (dayofyear(join_date) - 1) // 7 + 1) AS weekly, count(*) AS enrolments
FROM members
GROUP BY ALL
