"""Consecutive row numbers without a global window."""

from __future__ import annotations

import json
from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelstar.operators.joins import broadcast_if_small, lookup_join
from parcelstar.scratch import checkpointed

# monotonically_increasing_id stores the row index within a partition in its lower 33 bits.
_ROW_INDEX_MASK = (1 << 33) - 1


def number_rows(
    df: DataFrame, order: Sequence[str], output_col: str, by: Sequence[str] = ()
) -> DataFrame:
    """Add a 1-based bigint row number ``output_col``, sorted by a unique ``order`` and restarting in each ``by`` group.

    Rows are range-partitioned and numbered within each partition; only the partition sizes are collected to the driver.
    The partitions are checkpointed before they are read, so task retries cannot produce duplicate numbers.
    """
    partitioned = checkpointed(
        df.repartitionByRange(*by, *order)
        .sortWithinPartitions(*by, *order)
        .selectExpr(
            "*",
            "spark_partition_id() AS _range",
            f"monotonically_increasing_id() & {_ROW_INDEX_MASK} AS _index",
        )
    )
    partition_sizes = dict(partitioned.groupBy("_range").count().collect())
    offsets = list(
        accumulate(
            (
                partition_sizes.get(index, 0)
                for index in range(max(partition_sizes, default=0))
            ),
            initial=1,
        )
    )
    offset = F.get(F.from_json(F.lit(json.dumps(offsets)), "array<bigint>"), "_range")
    numbered = partitioned.withColumn(output_col, offset + F.col("_index")).drop(
        "_range", "_index"
    )
    if not by:
        return numbered
    group_offsets = broadcast_if_small(
        numbered.groupBy(*by).agg(F.min(output_col).alias("_first"))
    )
    return (
        lookup_join(numbered, group_offsets, by)
        .withColumn(output_col, F.col(output_col) - F.col("_first") + 1)
        .drop("_first")
    )
