"""Warehouse ingestion, data cleaning and collection run reports."""
