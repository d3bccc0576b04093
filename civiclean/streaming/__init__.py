"""Structured Streaming versions of the cleaning and validation jobs.

Each takes a streaming DataFrame of raw rows, writes its tables and checkpoint under ``output``, and returns
the running query. No stream uses a watermark: rows can arrive years late and must not be dropped.
"""
