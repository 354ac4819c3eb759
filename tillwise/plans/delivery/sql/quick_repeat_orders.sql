WITH placed AS (
    SELECT customer_id, order_id, count(*) AS items, min(order_time) AS order_time
    FROM customer_orders
    WHERE customer_id IS NOT NULL AND order_id IS NOT NULL AND order_time IS NOT NULL
    GROUP BY customer_id, order_id
)
SELECT own.*, other.order_id AS previous_order_id, other.order_time AS previous_time
FROM placed AS own
JOIN placed AS other USING (customer_id, items)
WHERE (other.order_time, other.order_id) < (own.order_time, own.order_id)
    AND other.order_time >= own.order_time - INTERVAL 10 MINUTE
QUALIFY row_number() OVER (
    PARTITION BY own.customer_id, own.order_id ORDER BY other.order_time DESC, other.order_id DESC
) = 1
