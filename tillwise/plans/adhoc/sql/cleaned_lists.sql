SELECT
    order_id,
    coalesce(array_to_string(excluded_list, ','), '') AS exclusions,
    coalesce(array_to_string(extra_list, ','), '') AS extras
FROM parsed_lines
