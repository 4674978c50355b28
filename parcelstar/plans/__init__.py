"""Batch jobs, with one package per subject area.

The modules in each package operate on DataFrames and stores passed in by the caller. The package's ``queries`` module
provides ``(spark, data_dir)`` entry points that run them on the tables in a data directory. The ``.sql`` files compute
the same results in plain DuckDB SQL, and the tests compare the two.
"""
