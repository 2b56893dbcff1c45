"""Jobs composed from the operators: each takes raw input DataFrames and returns a result DataFrame."""
