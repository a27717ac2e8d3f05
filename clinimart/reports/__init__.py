"""Dashboard reports. Each takes stored or computed mart DataFrames and returns a lazy result."""
