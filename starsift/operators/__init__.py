"""Table operators that take DataFrames and return a single DataFrame."""
