-- Every delivered run of an order with lines, and what is left after the runner's pay.
SELECT order_id, CAST(takings AS DECIMAL(18, 0)) - km * 0.30 AS profit
FROM parsed_runs
JOIN (SELECT order_id, sum(base_cost) AS takings FROM costed_lines GROUP BY order_id)
    USING (order_id)
WHERE delivered
