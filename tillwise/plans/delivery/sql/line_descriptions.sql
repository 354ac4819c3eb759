SELECT
    order_id,
    concat(
        pizza_name,
        ' - Exclude ' || nullif(exclusion_name, ''),
        ' - Extra ' || nullif(extras_name, '')
    ) AS pizza_description
FROM ticket_lines
