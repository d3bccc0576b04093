"""Column functions for parsing, standardising, imputing and flagging values.

All use native Spark expressions, and none raises on malformed values.
"""
