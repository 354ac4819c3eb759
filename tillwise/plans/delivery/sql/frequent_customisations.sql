WITH variants AS (
    SELECT
        pizza_id,
        coalesce(array_to_string(list_sort(list_distinct(excluded_list)), ','), '') AS excluded_ids,
        coalesce(array_to_string(list_sort(extra_list), ','), '') AS extra_ids
    FROM parsed_lines
    WHERE pizza_id IS NOT NULL AND len(excluded_list) + len(extra_list) > 0
)
SELECT *, count(*) AS items
FROM variants
GROUP BY ALL
HAVING count(*) * 500 >= (SELECT count(*) FROM variants)
