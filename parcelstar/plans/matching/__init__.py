"""Ownership analysis, deed parsing and entity resolution for names, addresses and parcels."""
