SELECT
    row_id,
    target,
    status,
    CASE WHEN target <> 'menu' THEN typed[1] END AS customer_id,
    CAST(CASE WHEN target = 'restaurant_sales' THEN typed[2] END AS DATE) AS order_date,
    CAST(CASE WHEN target = 'members' THEN typed[2] END AS DATE) AS join_date,
    CAST(CASE target WHEN 'restaurant_sales' THEN typed[3] WHEN 'menu' THEN typed[1] END AS BIGINT)
        AS product_id,
    CASE WHEN target = 'menu' THEN typed[2] END AS product_name,
    CAST(CASE WHEN target = 'menu' THEN typed[3] END AS INTEGER) AS price
FROM checked_feed
WHERE target IN ('restaurant_sales', 'menu', 'members')
