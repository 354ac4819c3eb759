SELECT order_id, 'ordered' AS event, order_time AS event_time FROM customer_orders
UNION ALL
SELECT order_id, 'picked_up', pickup_at FROM parsed_runs WHERE delivered
UNION ALL
SELECT order_id, 'corrected', changed_at FROM runner_order_changes
