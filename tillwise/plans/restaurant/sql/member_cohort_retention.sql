WITH cohorts AS (
    SELECT *, count(*) OVER (PARTITION BY cohort_month) AS cohort_size
    FROM (
        SELECT *, CAST(date_trunc('month', join_date) AS DATE) AS cohort_month FROM first_enrolments
    )
)
SELECT
    cohort_month,
    CAST(date_diff('month', cohort_month, order_date) AS INTEGER) AS months_since,
    cohort_size,
    count(DISTINCT customer_id) AS active_members,
    count(DISTINCT customer_id) / cohort_size AS retention
FROM cohorts
JOIN restaurant_sales USING (customer_id)
WHERE order_date >= join_date
GROUP BY cohort_month, months_since, cohort_size
