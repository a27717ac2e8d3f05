"""Spark warehouse jobs, reports and log analytics for an online consultation service."""

__version__ = "0.1.0"
