WITH records AS (
    SELECT runner_id, registration_date, true AS is_listed FROM runners
    UNION ALL BY NAME
    SELECT runner_id, delivered AS done, km, minutes, items, true AS is_listed
    FROM parsed_runs
    LEFT JOIN order_starts USING (order_id)
    UNION ALL BY NAME
    SELECT runner_id, rating FROM runner_rating WHERE rating BETWEEN 1 AND 5
)
SELECT
    runner_id,
    min(registration_date) AS registration_date,
    count(done) AS assigned,
    count(*) FILTER (done) AS delivered,
    CAST(coalesce(sum(items) FILTER (done), 0) AS BIGINT) AS delivered_items,
    CAST(sum(km) FILTER (done) AS DOUBLE) AS total_km,
    min(minutes) FILTER (done) AS min_minutes,
    max(minutes) FILTER (done) AS max_minutes,
    avg(rating) AS avg_rating
FROM records
GROUP BY runner_id
HAVING bool_or(is_listed)
