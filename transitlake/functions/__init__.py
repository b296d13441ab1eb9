"""Column expressions for cleaning, parsing and aggregation. All of them run in the JVM."""
