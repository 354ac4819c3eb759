SELECT * FROM merged_runs
