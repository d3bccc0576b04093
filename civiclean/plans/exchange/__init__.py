"""Loading and exporting CSV files."""
