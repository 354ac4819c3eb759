SELECT * FROM runner_rating WHERE rating IS NULL OR rating BETWEEN 1 AND 5
