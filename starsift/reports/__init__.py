"""Read-only analyses. Each takes DataFrames and returns a DataFrame."""
