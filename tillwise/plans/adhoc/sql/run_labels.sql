SELECT concat('Order ', order_id, ' by runner ', runner_id) AS label FROM runner_orders
