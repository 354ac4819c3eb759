SELECT
    row_id,
    fields[1] AS customer_id,
    CASE
        WHEN regexp_full_match(fields[2], ' *\d{4}-\d\d-\d\d *') AND trim(fields[2]) >= '0001'
        THEN try_cast(trim(fields[2]) AS DATE)
    END AS order_date,
    CASE
        WHEN regexp_full_match(fields[3], ' *[+-]?\d+ *') THEN try_cast(trim(fields[3]) AS BIGINT)
    END AS product_id
FROM load_rows
WHERE target = 'restaurant_sales'
