WITH placed AS (
    SELECT customer_id, order_id, min(order_time) AS order_time
    FROM customer_orders
    WHERE customer_id IS NOT NULL AND order_id IS NOT NULL AND order_time IS NOT NULL
    GROUP BY customer_id, order_id
),
failed AS (
    SELECT order_id FROM parsed_runs GROUP BY order_id HAVING NOT bool_or(delivered)
)
SELECT
    customer_id,
    own.order_id,
    own.order_time,
    arg_min(other.order_id, (-epoch_us(other.order_time), other.order_id))
        FILTER (other.order_time < own.order_time) AS previous_order_id,
    arg_min(other.order_id, (other.order_time, other.order_id))
        FILTER (other.order_time > own.order_time) AS next_order_id,
    count(*) FILTER (
        other.order_time > own.order_time AND other.order_time <= own.order_time + INTERVAL 168 HOUR
    ) AS orders_within_week
FROM (SELECT * FROM placed SEMI JOIN failed USING (order_id)) AS own
JOIN placed AS other USING (customer_id)
GROUP BY customer_id, own.order_id, own.order_time
