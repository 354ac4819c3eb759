SELECT
    count(*) FILTER ((exclusions IN ('', 'null') OR extras IN ('', 'null')) IS NOT TRUE) AS items,
    count(*) FILTER (len(excluded_list) > 0 AND len(extra_list) > 0) AS items_asked
FROM delivered_pairs
