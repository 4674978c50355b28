"""Extract records from the property service, land them and audit the responses."""
