SELECT order_id, customer_id, pizza_id, exclusions, extras, order_time, rnum FROM parsed_lines
