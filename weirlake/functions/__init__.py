"""Column expressions for connector encodings, using only built-in Spark functions (no UDFs)."""
