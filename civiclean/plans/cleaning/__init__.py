"""Transformations from the six raw tables to the six clean tables."""
