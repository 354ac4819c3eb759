WITH contents AS (
    SELECT DISTINCT dense_rank() OVER (ORDER BY customer_id, order_date) AS basket, product_id
    FROM restaurant_sales
    WHERE customer_id IS NOT NULL AND order_date IS NOT NULL AND product_id IS NOT NULL
),
limits AS (
    SELECT max(basket) AS total, greatest(2, (max(basket) + 499) // 500) AS needed FROM contents
),
ones AS (
    SELECT basket, [product_id] AS ids
    FROM contents
    QUALIFY count(*) OVER (PARTITION BY product_id) >= (SELECT needed FROM limits)
),
twos AS (
    SELECT basket, list_append(ones.ids, product_id) AS ids
    FROM ones JOIN contents USING (basket)
    WHERE product_id > ones.ids[-1]
    QUALIFY count(*) OVER (PARTITION BY ones.ids, product_id) >= (SELECT needed FROM limits)
),
threes AS (
    SELECT basket, list_append(twos.ids, product_id) AS ids
    FROM twos JOIN contents USING (basket)
    WHERE product_id > twos.ids[-1]
    QUALIFY count(*) OVER (PARTITION BY twos.ids, product_id) >= (SELECT needed FROM limits)
),
fours AS (
    SELECT basket, list_append(threes.ids, product_id) AS ids
    FROM threes JOIN contents USING (basket)
    WHERE product_id > threes.ids[-1]
    QUALIFY count(*) OVER (PARTITION BY threes.ids, product_id) >= (SELECT needed FROM limits)
)
SELECT
    array_to_string(ids, ',') AS product_ids,
    CAST(len(ids) AS INTEGER) AS set_size,
    count(*) AS baskets,
    count(*) / (SELECT total FROM limits) AS support
FROM (FROM ones UNION ALL FROM twos UNION ALL FROM threes UNION ALL FROM fours)
GROUP BY ids
