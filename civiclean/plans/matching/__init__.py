"""Fuzzy matching and label standardisation jobs."""
