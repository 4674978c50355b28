"""Build and join dimensions: distinct attribute tuples with surrogate keys assigned in order of first appearance."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcelstar.operators.constraints import MEMBER_KEY_COLUMNS, filter_by_key_column
from parcelstar.operators.joins import prefilter_by_keys
from parcelstar.operators.numbering import number_rows
from parcelstar.operators.salting import (
    find_hot_keys,
    salted_lookup,
    lookup_with_hot_keys,
)
from parcelstar.scratch import checkpointed


def distinct_members(
    df: DataFrame, attributes: Sequence[str], order_col: str = "record_no"
) -> DataFrame:
    """Return the distinct combinations of ``attributes``, each with ``first_<order_col>`` and ``record_count``."""
    return df.groupBy(*attributes).agg(*_occurrence_aggregates(order_col))


def _occurrence_aggregates(order_col: str) -> list[Column]:
    return [
        F.min(order_col).alias(f"first_{order_col}"),
        F.count(order_col).alias("record_count"),
    ]


def build_dimension(
    df: DataFrame,
    attributes: Sequence[str],
    key_col: str,
    order_col: str = "record_no",
    group_cols: Sequence[str] = (),
) -> DataFrame:
    """Assign surrogate keys 1..N to distinct members by first appearance, restarting for each ``group_cols`` group.

    ``order_col`` must be unique so that the keys are independent of row order and partitioning.
    """
    members = distinct_members(df, [*group_cols, *attributes], order_col)
    return number_rows(members, [f"first_{order_col}"], key_col, group_cols)


def attach_surrogate_key(
    df: DataFrame,
    dimension_df: DataFrame,
    attributes: Sequence[str],
    key_col: str,
    order_col: str = "record_no",
) -> DataFrame:
    """Add the dimension's surrogate key to each row using a null-safe join on ``attributes``.

    Default values turn some members into hot keys. These are detected from ``record_count`` and salted.
    """
    return salted_lookup(
        df,
        dimension_df.select(*attributes, key_col, "record_count"),
        attributes,
        "record_count",
        order_col,
    )


def join_dimensions(
    facts: DataFrame, dimensions: Mapping[str, DataFrame], fact_id_col: str
) -> DataFrame:
    """Join dimension columns onto the facts. ``dimensions`` maps foreign keys to tables with one row per key.

    A single aggregation over all foreign key columns finds the hot keys to salt, which may include NULL.
    """
    if not dimensions:
        return facts
    key_counts = (
        facts.unpivot([], list(dimensions), *MEMBER_KEY_COLUMNS)
        .groupBy(*MEMBER_KEY_COLUMNS)
        .count()
    )
    hot_keys = find_hot_keys(key_counts, MEMBER_KEY_COLUMNS, "count")
    for key_col, dimension_df in dimensions.items():
        facts = lookup_with_hot_keys(
            facts,
            dimension_df,
            [key_col],
            None if hot_keys is None else filter_by_key_column(hot_keys, key_col),
            fact_id_col,
        )
    return facts


def extend_dimension(
    df: DataFrame,
    existing_df: DataFrame,
    attributes: Sequence[str],
    key_col: str,
    order_col: str = "record_no",
) -> DataFrame:
    """Return the distinct members of ``df`` with their surrogate keys and an ``is_new`` flag.

    Members found in ``existing_df`` reuse their key, or the smallest one if there are several. New members get
    sequential keys after the current maximum, in order of first appearance.
    """
    # Aggregating the union matches both sides in a single shuffle. Prefilter to avoid shuffling unrelated members.
    candidates = prefilter_by_keys(
        existing_df.select(*attributes, key_col), df, attributes
    )
    combined_df = df.select(*attributes, order_col).unionByName(
        candidates, allowMissingColumns=True
    )
    matched_df = combined_df.groupBy(*attributes).agg(
        *_occurrence_aggregates(order_col), F.min(key_col).alias(key_col)
    )
    members = checkpointed(
        matched_df.where("record_count > 0").withColumn(
            "is_new", F.col(key_col).isNull()
        )
    )
    max_key = existing_df.agg(F.max(key_col)).first()[0] or 0
    new_members = number_rows(
        members.where("is_new"), [f"first_{order_col}"], key_col
    ).withColumn(key_col, F.col(key_col) + max_key)
    return members.where("NOT is_new").unionByName(new_members)
