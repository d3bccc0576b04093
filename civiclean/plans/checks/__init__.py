"""Data quality jobs that detect and count violations without modifying any values."""
