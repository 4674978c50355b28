"""Salted joins that distribute hot keys evenly across tasks.

Rows with a hot key are salted by a hash of their row id, and the matching lookup row is replicated for each salt value.
Unlike adaptive skew join handling, this avoids first writing the entire key to one shuffle partition. Other keys join
as usual.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcelstar.functions.columns import alias_columns
from parcelstar.operators.joins import broadcast_if_small, lookup_join
from parcelstar.scratch import checkpointed
from parcelstar.session import get_max_group_rows

# Salt buckets are this many times smaller than the hot key threshold, so that they balance across tasks.
_SALT_GRANULARITY = 20


def find_hot_keys(
    key_counts: DataFrame, on: Sequence[str], count_col: str
) -> DataFrame | None:
    """Return the keys whose ``count_col`` exceeds the per-task limit with their salt bucket counts, or None if empty."""
    threshold = get_max_group_rows(key_counts.sparkSession)
    hot_keys = key_counts.where(F.col(count_col) > threshold).select(
        *on,
        F.expr(f"`{count_col}` * {_SALT_GRANULARITY} DIV {threshold}").alias("_pieces"),
    )
    return None if hot_keys.isEmpty() else broadcast_if_small(hot_keys)


def lookup_with_hot_keys(
    rows: DataFrame,
    lookup_table: DataFrame,
    on: Sequence[str],
    hot_keys: DataFrame | None,
    row_id: str,
    how: str = "left",
) -> DataFrame:
    """Run a ``lookup_join``, salting the given ``hot_keys`` from ``find_hot_keys``."""
    if hot_keys is None:
        return lookup_join(rows, lookup_table, on, how)
    hot_keys = hot_keys.toDF(*on, "_pieces")
    num_salts = F.coalesce("_pieces", F.lit(1))
    salted = (
        lookup_join(rows, hot_keys, on)
        .withColumn("_salt", F.pmod(F.xxhash64(row_id), num_salts))
        .drop("_pieces")
    )
    replicated = (
        lookup_join(lookup_table, hot_keys, on)
        .withColumn("_salt", F.explode(F.sequence(F.lit(0), num_salts - 1)))
        .drop("_pieces")
    )
    return lookup_join(salted, replicated, [*on, "_salt"], how).drop("_salt")


def salted_lookup(
    rows: DataFrame,
    lookup_table: DataFrame,
    on: Sequence[str],
    count_col: str,
    row_id: str,
) -> DataFrame:
    """Run a salted left ``lookup_join`` using the lookup table's per-key row counts in ``count_col``, which is dropped."""
    return lookup_with_hot_keys(
        rows,
        lookup_table.drop(count_col),
        on,
        find_hot_keys(lookup_table, on, count_col),
        row_id,
    )


def skew_aware_lookup(
    rows: DataFrame,
    lookup_table: DataFrame,
    on: Sequence[str],
    row_id: str,
    how: str = "left",
) -> DataFrame:
    """Run a ``lookup_join``, counting keys first to salt the hot ones. ``rows`` should be cheap to scan again."""
    key_counts = rows.groupBy(*on).agg(F.count("*").alias("_size"))
    return lookup_with_hot_keys(
        rows, lookup_table, on, find_hot_keys(key_counts, on, "_size"), row_id, how
    )


def with_group_aggregates(
    rows: DataFrame, by: Sequence[str], row_id: str, **aggregates: Column | str
) -> DataFrame:
    """Add group aggregates to each row, as a window would, but without sending an entire group to one task."""
    rows = checkpointed(rows)
    aggregated = checkpointed(
        rows.groupBy(*by).agg(*alias_columns(**aggregates, _size="count(*)"))
    )
    return salted_lookup(rows, aggregated, by, "_size", row_id)
