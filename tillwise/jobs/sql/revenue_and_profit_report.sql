SELECT
    CAST(sum(list_price) AS BIGINT) AS base_revenue,
    CAST(sum(base_cost + extra_cost) AS BIGINT) AS revenue_with_extras,
    CAST(sum(base_cost + extra_cost + surcharge) AS BIGINT) AS revenue_with_surcharge,
    (SELECT CAST(sum(profit) AS DOUBLE) FROM run_profits) AS profit
FROM costed_lines
JOIN parsed_runs USING (order_id)
WHERE delivered
