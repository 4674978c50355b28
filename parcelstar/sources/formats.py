"""Supported file formats and the read and write options needed for a lossless round trip."""

from __future__ import annotations

PARQUET = "parquet"
JSON = "json"
CSV = "csv"

_CSV_DIALECT = {
    "header": "true",
    "encoding": "UTF-8",
    "escape": '"',
    # An explicit line separator stops the reader from normalizing CRLF inside quoted fields.
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
_JSON_DIALECT = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}

WRITE_OPTIONS = {
    PARQUET: {},
    JSON: _JSON_DIALECT,
    # Multiline CSV files are not splittable, so cap the number of records per file.
    CSV: {**_CSV_DIALECT, "emptyValue": "", "maxRecordsPerFile": "1000000"},
}

READ_OPTIONS = {
    PARQUET: {},
    JSON: {**_JSON_DIALECT, "mode": "FAILFAST"},
    CSV: {
        **_CSV_DIALECT,
        "multiLine": "true",
        "enforceSchema": "true",
        "mode": "FAILFAST",
    },
}
