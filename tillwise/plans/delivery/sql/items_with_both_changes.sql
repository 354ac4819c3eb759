SELECT count(*) AS items
FROM delivered_pairs
WHERE len(excluded_list) > 0 AND len(extra_list) > 0
