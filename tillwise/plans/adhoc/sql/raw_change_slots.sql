SELECT
    order_id,
    string_split(exclusions || ',', ',')[1] AS exc1,
    string_split(exclusions || ',', ',')[2] AS exc2,
    string_split(extras || ',', ',')[1] AS ext1,
    string_split(extras || ',', ',')[2] AS ext2
FROM customer_orders
