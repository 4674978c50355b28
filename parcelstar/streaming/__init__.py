"""Structured Streaming jobs that ingest from a landing directory.

Each job stores its checkpoint alongside its output and resumes from it on restart. None uses a watermark: records can
arrive days late and be redelivered at any time, and late data must not be dropped.
"""
