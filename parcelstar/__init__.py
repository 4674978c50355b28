"""Spark ETL for property records, from raw API JSON to a validated star schema and reports."""

__version__ = "0.1.0"
