-- Every raw row for a known table, with its status and, if it loads, its values as canonical text.
WITH layouts (target, types) AS (
    VALUES
        ('restaurant_sales', ['text', 'date', 'bigint']),
        ('menu', ['bigint', 'text', 'int']),
        ('members', ['text', 'date']),
        ('runners', ['bigint', 'date']),
        ('customer_orders', ['bigint', 'bigint', 'bigint', 'text', 'text', 'time']),
        ('runner_orders', ['bigint', 'bigint', 'text', 'text', 'text', 'text']),
        ('pizza_names', ['bigint', 'text']),
        ('pizza_recipes', ['bigint', 'text']),
        ('pizza_toppings', ['bigint', 'text'])
),
cells AS (
    SELECT row_id, generate_subscripts(fields, 1) AS place, unnest(fields) AS raw,
        unnest(types) AS wanted
    FROM load_rows
    JOIN layouts USING (target)
    WHERE len(fields) = len(types)
),
readings AS (
    SELECT *, CASE
        WHEN wanted = 'text' THEN raw
        WHEN wanted = 'bigint' AND regexp_full_match(bare, '[+-]?\d+')
            THEN CAST(try_cast(bare AS BIGINT) AS VARCHAR)
        WHEN wanted = 'int' AND regexp_full_match(bare, '[+-]?\d+')
            THEN CAST(try_cast(bare AS INTEGER) AS VARCHAR)
        WHEN wanted = 'date' AND bare >= '0001' AND regexp_full_match(bare, '\d{4}-\d\d-\d\d')
            THEN CAST(try_cast(bare AS DATE) AS VARCHAR)
        WHEN wanted = 'time' AND bare >= '0001'
            AND regexp_full_match(bare, '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d')
            THEN CAST(try_cast(bare AS TIMESTAMP) AS VARCHAR)
    END AS reading
    FROM (SELECT *, trim(raw, ' ') AS bare FROM cells)
),
verdicts AS (
    SELECT row_id, bool_and(raw IS NULL OR reading IS NOT NULL) AS fits,
        list(reading ORDER BY place) AS readings
    FROM readings
    GROUP BY row_id
)
SELECT
    row_id,
    target,
    CASE WHEN fits THEN 'loaded' WHEN NOT fits THEN 'bad_value' ELSE 'bad_shape' END AS status,
    CASE WHEN fits THEN readings END AS typed
FROM load_rows
JOIN layouts USING (target)
LEFT JOIN verdicts USING (row_id)
