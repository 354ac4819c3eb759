SELECT
    order_id, customer_id, pizza_id, exclusions, extras, order_time,
    rnum, pizza_name, exclusion_name, extras_name
FROM ticket_lines
