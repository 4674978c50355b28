"""Warehouse validation, loading and maintenance."""
