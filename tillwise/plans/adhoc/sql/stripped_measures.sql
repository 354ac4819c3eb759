SELECT
    order_id,
    regexp_replace(distance, '[a-zA-Z]', '', 'g') AS distance_text,
    regexp_replace(duration, '[^0-9]', '', 'g') AS duration_digits,
    regexp_replace(duration, '[^0-9.]', '', 'g') AS duration_number
FROM runner_orders
