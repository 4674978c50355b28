"""Reporting tables for the dashboard: sales, prices, taxes and maps."""
