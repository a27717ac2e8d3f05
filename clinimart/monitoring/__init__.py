"""Health and usage monitoring for registered databases and clusters."""
