SELECT
    order_id, customer_id, pizza_id, exclusions, extras, order_time,
    excluded_slots[1] AS exc1,
    excluded_slots[2] AS exc2,
    extra_slots[1] AS ext1,
    extra_slots[2] AS ext2
FROM parsed_lines
