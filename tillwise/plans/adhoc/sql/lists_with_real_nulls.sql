SELECT
    order_id,
    CASE WHEN exclusions NOT IN ('', 'null') THEN exclusions END AS exclusions,
    CASE WHEN extras NOT IN ('', 'null') THEN extras END AS extras
FROM customer_orders
