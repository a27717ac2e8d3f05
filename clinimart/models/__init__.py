"""Estimates and predictions based on consultation data."""
