"""Exact quantiles for groups of any size."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcelstar.operators.joins import broadcast_if_small, lookup_join
from parcelstar.operators.ordered_groups import OrderedGroups, group_size, row_number
from parcelstar.scratch import checkpointed


def exact_quantiles(
    df: DataFrame,
    by: Sequence[str],
    value_col: str,
    quantiles: Mapping[str, float],
    row_id: str = "record_no",
) -> DataFrame:
    """Return one row per group with its ``group_size`` and the named quantiles of a non-NULL ``value_col``.

    Quantile p is the value at 0-based position p * (n - 1), with linear interpolation. Spark's ``percentile`` gives
    the same result but holds all of a group's values in one task's memory. This function ranks rows instead, and the
    unique ``row_id`` breaks ties so that even heavily repeated values can be distributed across tasks.
    """
    groups = OrderedGroups.of(
        df.select(*by, value_col, row_id), by, [value_col, row_id]
    )
    ranked = groups.with_columns(_rank=row_number(), _size=group_size()).rows()
    return ranked.groupBy(*by).agg(
        F.count("*").alias("group_size"),
        *(
            _interpolate_quantile(value_col, probability).alias(name)
            for name, probability in quantiles.items()
        ),
    )


def with_median(df: DataFrame, by: Sequence[str], value_col: str) -> DataFrame:
    """Add ``group_size`` and the exact ``median_<value_col>`` of each row's group."""
    df = checkpointed(df)
    return lookup_join(
        df,
        broadcast_if_small(
            exact_quantiles(df, by, value_col, {f"median_{value_col}": 0.5})
        ),
        by,
    )


def _interpolate_quantile(value_col: str, probability: float) -> Column:
    position = f"{probability}D * (_size - 1)"
    lower = f"max(`{value_col}`) FILTER (WHERE _rank - 1 = floor({position}))"
    upper = f"max(`{value_col}`) FILTER (WHERE _rank - 1 = ceil({position}))"
    fraction = f"max({position} - floor({position}))"
    return F.expr(
        f"if({lower} = {upper}, {lower}, {lower} * (1 - {fraction}) + {upper} * {fraction})"
    )
