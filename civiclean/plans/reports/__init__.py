"""Reports on the clean data."""
