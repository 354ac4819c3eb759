SELECT
    (SELECT count(*) FROM customer_orders) AS items,
    (SELECT count(*) FROM order_starts) AS orders,
    (SELECT count(DISTINCT pickup_time) FROM parsed_runs) AS pickup_values,
    (SELECT count(DISTINCT pickup_time) FROM parsed_runs WHERE delivered) AS delivered_pickups,
    CAST(coalesce(sum(pairs), 0) AS BIGINT) AS delivered_items,
    max(pizzas) AS max_items
FROM (SELECT count(*) AS pairs, count(pizza_id) AS pizzas FROM delivered_pairs GROUP BY order_id)
