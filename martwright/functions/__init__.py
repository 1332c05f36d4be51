"""Column expressions for parsing staged text, using only Spark SQL built-ins (no UDFs)."""
