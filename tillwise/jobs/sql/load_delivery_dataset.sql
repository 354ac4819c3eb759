SELECT
    row_id,
    target,
    status,
    array_to_string([coalesce(value, '<NULL>') FOR value IN typed], '|') AS stored_values
FROM checked_feed
WHERE target NOT IN ('restaurant_sales', 'menu', 'members')
