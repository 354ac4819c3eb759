-- Every line paired with every delivered run of its order.
SELECT *, (epoch_us(pickup_at) - epoch_us(order_time)) // 60000000 AS elapsed
FROM parsed_lines
JOIN parsed_runs USING (order_id)
WHERE delivered
