"""Generic DataFrame operators with no council-specific logic.

All are designed for skewed data, where a single key may account for a large share of the rows.
"""
