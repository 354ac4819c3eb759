SELECT
    order_id, customer_id, pizza_id, exclusions, extras, order_time,
    CAST(len(excluded_list) AS INTEGER) AS removed,
    CAST(len(extra_list) AS INTEGER) AS added
FROM parsed_lines
