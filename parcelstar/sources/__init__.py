"""Readers and writers for input tables, the property API, JSON and CSV files, stored tables and databases."""
