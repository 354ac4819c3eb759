SELECT order_id, customer_id, rnum, base_cost, extra_cost, surcharge
FROM costed_lines
JOIN parsed_runs USING (order_id)
WHERE delivered
