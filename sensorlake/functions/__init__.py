"""Column expressions built from native Spark functions, for both batch and streaming queries."""
