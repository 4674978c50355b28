"""Operators that turn a raw text corpus into training data for language models.

A documents table has ``doc_id`` (bigint) and ``text`` columns. All operators treat NULL text as empty and a NULL id as
an ordinary id, and return an empty result for empty input. Operators read only their documented columns, so
other columns may have any name. See each operator's docstring for how it handles duplicate rows.
"""
