"""Column expressions for timestamps, monetary amounts, names and CSV or JSON lines."""
