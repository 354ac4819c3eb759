SELECT
    min(minutes) AS min_duration,
    max(minutes) AS max_duration,
    max_duration - min_duration AS difference
FROM delivered_pairs
