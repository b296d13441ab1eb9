"""Text corpus preparation for LLM training. The rest of the library doesn't depend on it."""
