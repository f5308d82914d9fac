"""Domain-agnostic DataFrame operations that have no single built-in Spark equivalent."""
