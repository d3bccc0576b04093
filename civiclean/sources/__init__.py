"""Readers and writers for raw tables, CSV extracts and versioned tables."""
