-- Every line with its number. Each list gives one id or null per slot, and the ids alone.
SELECT
    *,
    [id FOR id IN excluded_slots IF id IS NOT NULL] AS excluded_list,
    [id FOR id IN extra_slots IF id IS NOT NULL] AS extra_list
FROM (
    SELECT
        *,
        CAST(row_number() OVER (
            PARTITION BY order_id ORDER BY pizza_id, exclusions, extras, customer_id, order_time
        ) AS INTEGER) AS rnum,
        [
            CASE WHEN NOT contains(item, '.')
                THEN try_cast(regexp_replace(item, '[^0-9]', '', 'g') AS BIGINT) END
            FOR item IN string_split(coalesce(exclusions, ''), ',')
        ] AS excluded_slots,
        [
            CASE WHEN NOT contains(item, '.')
                THEN try_cast(regexp_replace(item, '[^0-9]', '', 'g') AS BIGINT) END
            FOR item IN string_split(coalesce(extras, ''), ',')
        ] AS extra_slots
    FROM customer_orders
)
