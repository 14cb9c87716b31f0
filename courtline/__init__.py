"""Box-score archive to features and forecasts, as Spark jobs."""
