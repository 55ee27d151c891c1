"""Column expressions using only built-in Spark functions, so no rows are serialized to Python."""
