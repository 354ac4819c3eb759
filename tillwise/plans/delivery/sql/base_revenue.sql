SELECT CAST(sum(list_price) AS BIGINT) AS revenue
FROM costed_lines
JOIN parsed_runs USING (order_id)
WHERE delivered
