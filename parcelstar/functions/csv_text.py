"""Split CSV text into rows and cells.

Spark's CSV reader pads or truncates each row to the schema and assumes one line ending per file. Rejecting
ragged rows and distinguishing empty cells from missing ones requires the raw cells.
The patterns never backtrack, so long cells are matched in linear time without growing the stack.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_BYTE_ORDER_MARK = r"\A\x{FEFF}"
_ROW_PATTERN = r'(?:[^"\r\n]++|"[^"]*+"?|\r(?!\n))++'
_CELL_PATTERN = r',((?:[^",]++|"[^"]*+"?)*+)'


def split_csv_rows(content: Column | str) -> Column:
    """Split file content into rows on unquoted LF or CRLF, keeping the header and skipping empty lines."""
    return F.regexp_extract_all(
        F.regexp_replace(content, _BYTE_ORDER_MARK, ""), F.lit(_ROW_PATTERN), 0
    )


def _split_raw_cells(row: Column | str) -> Column:
    return F.regexp_extract_all(F.concat(F.lit(","), row), F.lit(_CELL_PATTERN), 1)


def csv_cell_count(row: Column | str) -> Column:
    """Return the number of cells in a row."""
    return F.array_size(_split_raw_cells(row))


def csv_cells(row: Column | str) -> Column:
    """Split a row into cells and unquote them. Backslash and '#' are treated as literal characters."""

    def unquote(cell: Column) -> Column:
        unquoted = F.replace(
            F.substring(cell, 2, F.length(cell) - 2), F.lit('""'), F.lit('"')
        )
        return F.when(cell.like('"%"'), unquoted).otherwise(cell)

    return F.transform(_split_raw_cells(row), unquote)
