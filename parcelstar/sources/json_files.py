"""JSON file I/O for property records: splittable JSON Lines, or arrays in the API response format."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelstar.schemas import RECORD_SCHEMA
from parcelstar.session import configure
from parcelstar.sources.formats import JSON, READ_OPTIONS, WRITE_OPTIONS
from parcelstar.sources.json_arrays import read_array_objects
from parcelstar.sources.responses import typed_records

_POSITIONS_PER_FILE = 1 << 32

# Gzip files are not splittable, so cap the number of records per file.
_COMPRESSION_OPTIONS = {"compression": "gzip", "maxRecordsPerFile": "50000"}


def write_record_lines(
    records: DataFrame, output_dir: str, compressed: bool = False
) -> None:
    """Write records to a new directory as JSON Lines in the record schema.

    Set ``compressed`` to gzip the output. This saves most of the space, since every line repeats the field names.
    """
    records.write.options(
        **WRITE_OPTIONS[JSON], **(_COMPRESSION_OPTIONS if compressed else {})
    ).json(output_dir)


def read_record_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read plain or compressed JSON Lines in the record schema. Malformed lines fail the job to avoid data loss."""
    return (
        configure(spark)
        .read.schema(RECORD_SCHEMA)
        .options(**READ_OPTIONS[JSON])
        .json(path)
    )


def read_record_arrays(spark: SparkSession, path: str) -> DataFrame:
    """Read files that each contain a single JSON array in the API response format, pretty-printed or not.

    ``record_no`` is ordered by file path, then by position in the array. The job fails if a file is not a single valid
    JSON array.
    """
    record_no = (F.col("file_id") - 1) * _POSITIONS_PER_FILE + F.col("index")
    return typed_records(
        read_array_objects(spark, path).select(record_no.alias("record_no"), "record")
    )
