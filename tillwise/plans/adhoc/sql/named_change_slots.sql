SELECT
    order_id,
    pizza_id,
    (SELECT topping_name FROM topping_labels WHERE topping_id = excluded_slots[1]) AS exc1_name,
    (SELECT topping_name FROM topping_labels WHERE topping_id = excluded_slots[2]) AS exc2_name,
    (SELECT topping_name FROM topping_labels WHERE topping_id = extra_slots[1]) AS ext1_name,
    (SELECT topping_name FROM topping_labels WHERE topping_id = extra_slots[2]) AS ext2_name
FROM parsed_lines
