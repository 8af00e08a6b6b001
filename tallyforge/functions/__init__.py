"""Column expressions. Each takes and returns ``Column`` objects without triggering a Spark job."""
