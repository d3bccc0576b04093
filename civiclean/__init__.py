"""Cleaning, quality checks and repair of messy local-government tables on Spark."""

__version__ = "0.1.0"
