"""Delay log analytics. Queries read bronze string columns and ignore unparseable values."""
