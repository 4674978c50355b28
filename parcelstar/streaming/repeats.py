"""Streaming deduplication."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_NUM_SALTS = 256


def deduplicate_stream(stream: DataFrame) -> DataFrame:
    """Emit each distinct row once, in the micro-batch where it first appears.

    A single ``dropDuplicates`` would shuffle all copies of a row to one task. To avoid that skew, rows are first
    deduplicated with a salt based on their input partition, leaving few copies for the final pass.
    """
    partially_deduplicated = stream.withColumn(
        "_salt", F.spark_partition_id() % _NUM_SALTS
    ).dropDuplicates()
    return partially_deduplicated.drop("_salt").dropDuplicates()
