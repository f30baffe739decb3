"""Reports on the log. Each takes the raw log as a DataFrame, cleans it and returns a DataFrame."""
