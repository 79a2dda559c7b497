"""Column functions built from native Spark expressions, independent of the session time zone."""
