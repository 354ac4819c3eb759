"""Models fitted on Spark: ratings, segments, delivery times, risks, recommendations and demand."""
