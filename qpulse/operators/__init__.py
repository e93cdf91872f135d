"""Analytics operators: DataFrames in, a DataFrame out; key, time and value
columns are parameters, constants default to the platform's settings."""
