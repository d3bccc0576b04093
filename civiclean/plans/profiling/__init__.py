"""Jobs that profile the raw data before quality rules are defined."""
