-- Every titled line with the names of its changes.
SELECT
    line.*,
    coalesce(named.left_off, '') AS exclusion_name,
    coalesce(named.put_on, '') AS extras_name
FROM titled_lines AS line
LEFT JOIN (
    SELECT
        order_id,
        rnum,
        string_agg(topping_name, ', ' ORDER BY slot) FILTER (kind = 'exclusion') AS left_off,
        string_agg(topping_name, ', ' ORDER BY slot) FILTER (kind = 'extra') AS put_on
    FROM change_items
    JOIN topping_labels USING (topping_id)
    GROUP BY order_id, rnum
) AS named ON line.order_id IS NOT DISTINCT FROM named.order_id AND line.rnum = named.rnum
