SELECT
    customer_id,
    if(exclusions IN ('', 'null') AND extras IN ('', 'null'), 'unmodified', 'modified') AS mod,
    count(*) AS items
FROM delivered_pairs
GROUP BY ALL
