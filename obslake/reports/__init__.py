"""Reports on data lake health and weather observations. Each report takes DataFrames and returns a DataFrame."""
