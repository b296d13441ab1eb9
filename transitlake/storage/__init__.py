"""Table storage: the published warehouse and scratch space for intermediate results."""
