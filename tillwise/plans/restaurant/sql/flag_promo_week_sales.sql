SELECT
    * EXCLUDE (days_since),
    days_since IS NOT NULL AS is_member,
    coalesce(days_since <= 6, false) AS in_promo,
    CASE WHEN days_since <= 6 THEN CAST(days_since AS INTEGER) END AS promo_day
FROM (
    SELECT *, order_date - (
        SELECT max(join_date) FROM members
        WHERE members.customer_id = sale.customer_id AND join_date <= order_date
    ) AS days_since
    FROM restaurant_sales AS sale
)
