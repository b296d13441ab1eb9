"""Warehouse pipeline stages, from landed files to published metrics."""
