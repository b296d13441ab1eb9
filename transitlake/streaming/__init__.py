"""Structured Streaming jobs that update warehouse tables as delay records arrive."""
