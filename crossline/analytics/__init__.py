"""Reports on bars, alerts and runs. Each report takes DataFrames and returns a DataFrame."""
