SELECT order_id, rnum, kind, slot, pizza_id, topping_id FROM change_items
