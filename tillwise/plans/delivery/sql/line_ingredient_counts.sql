SELECT *, count(*) AS quantity FROM ingredient_copies GROUP BY ALL
