"""Sync and reconcile tables between the warehouse and serving databases."""
