"""Structured Streaming jobs that incrementally update warehouse tables.

Each job takes a streaming DataFrame and resumes from its checkpoint. Rows can arrive up to a year
late and must still be processed, so a watermark can't bound Spark's state store. State is kept in
ledger tables instead, and each batch reads only the ranges it can affect.
"""
