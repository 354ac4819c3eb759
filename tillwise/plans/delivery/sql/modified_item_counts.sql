SELECT
    customer_id,
    if(len(excluded_list) + len(extra_list) > 0, 'modified', 'unmodified') AS mod,
    count(*) AS items
FROM delivered_pairs
GROUP BY ALL
