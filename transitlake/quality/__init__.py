"""Data quality checks on landed files and loaded tables, and comparisons between editions."""
