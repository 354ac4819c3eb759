SELECT CAST(sum(base_cost + extra_cost) AS BIGINT) AS revenue
FROM costed_lines
JOIN parsed_runs USING (order_id)
WHERE delivered
