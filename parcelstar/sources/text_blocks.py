"""Read text files as ordered chunks, for formats where parsing a chunk depends on the preceding chunks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from parcelstar.functions.columns import alias_columns
from parcelstar.operators.joins import broadcast_if_small
from parcelstar.operators.numbering import number_rows

# Columns that identify a block, the input split read by a single task.
BLOCK_KEY = ["path", "block"]


def read_delimited_chunks(
    spark: SparkSession, path: str, delimiter: str, larger_than: int = 0
) -> DataFrame:
    """Split text files on ``delimiter``, returning one row per chunk.

    Each row has the chunk's ``value``, the ``BLOCK_KEY`` columns, ``place`` (its sort key within the file) and
    ``file_size``. Only files of more than ``larger_than`` bytes are read.
    """
    metadata_columns = alias_columns(
        path="_metadata.file_path",
        block="_metadata.file_block_start",
        file_size="_metadata.file_size",
    )
    chunks = spark.read.text(path, lineSep=delimiter).select("value", *metadata_columns)
    position = F.struct("block", F.monotonically_increasing_id().alias("piece"))
    return chunks.where(F.col("file_size") > larger_than).withColumn("place", position)


def block_window() -> WindowSpec:
    """Return a window over the chunks of each block, ordered by position."""
    return Window.partitionBy(*BLOCK_KEY).orderBy("place")


def file_window() -> WindowSpec:
    """Return a window over the blocks of each file, ordered by offset. Expects one row per block."""
    return Window.partitionBy("path").orderBy("block")


def assign_file_ids(df: DataFrame) -> DataFrame:
    """Assign a 1-based ``file_id`` to each distinct ``path``, in path order."""
    return broadcast_if_small(
        number_rows(df.select("path").distinct(), ["path"], "file_id")
    )


def count_char(character: str, text: Column | str) -> Column:
    """Count the occurrences of an ASCII character in a string column."""
    return F.octet_length(text) - F.octet_length(F.replace(text, F.lit(character)))
