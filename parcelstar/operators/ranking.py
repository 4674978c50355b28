"""Select the first, last or top N rows per group, reducing rows map-side before the shuffle."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def first_row_per_group(
    df: DataFrame, by: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the full row with the smallest ``order`` value in each group."""
    return _select_row_per_group(df, by, order, F.min_by)


def last_row_per_group(
    df: DataFrame, by: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the full row with the largest ``order`` value in each group."""
    return _select_row_per_group(df, by, order, F.max_by)


def _select_row_per_group(
    df: DataFrame,
    by: Sequence[str],
    order: Sequence[str],
    agg_func: Callable[[Column, Column], Column],
) -> DataFrame:
    value_cols = [name for name in df.columns if name not in by]
    # This aggregate sorts its input. A leading hash resolves most comparisons, even for keys with a common prefix.
    groups = df.groupBy(F.xxhash64(*by), *by)
    return groups.agg(
        agg_func(F.struct(*value_cols), F.struct(*order)).alias("_row")
    ).select(*by, "_row.*")


def top_n_per_group(
    df: DataFrame,
    by: Sequence[str],
    order: Sequence[Column | str],
    n: int,
    rank_col: str,
) -> DataFrame:
    """Return the first ``n`` rows of each group, with their 1-based rank in ``rank_col``.

    Spark pushes the limit below the shuffle, so each task shuffles at most ``n`` rows of a skewed group.
    """
    ranked = df.withColumn(
        rank_col, F.row_number().over(Window.partitionBy(*by).orderBy(*order))
    )
    return ranked.where(F.col(rank_col) <= n)
