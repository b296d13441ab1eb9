"""A Spark warehouse and analytics library for transit schedule feeds and delay logs."""

__version__ = "0.1.0"
