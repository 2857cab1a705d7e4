"""Read-only reports on pipeline data. Each report takes DataFrames and returns a DataFrame."""
