"""Log transformations that take and return DataFrames."""
