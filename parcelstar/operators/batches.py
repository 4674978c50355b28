"""Split a table into consecutive batches to replay historical data through an incremental job."""

from __future__ import annotations

from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DEFAULT_BATCHES = 3


def split_into_batches(
    df: DataFrame, order_col: str, n_batches: int = DEFAULT_BATCHES
) -> list[DataFrame]:
    """Split ``df`` by ranges of ``order_col`` into up to ``n_batches`` batches of roughly equal size.

    ``order_col`` must be non-NULL. Rows with equal values stay in the same batch.
    """
    quantiles = [(index + 1) / n_batches for index in range(n_batches)]
    upper_bounds = sorted(
        set(df.agg(F.percentile_approx(order_col, quantiles, 1000)).first()[0] or [])
    )
    batches = []
    for lower, upper in pairwise([None, *upper_bounds[:-1], None]):
        batch = df if lower is None else df.where(F.col(order_col) > F.lit(lower))
        batches.append(
            batch if upper is None else batch.where(F.col(order_col) <= F.lit(upper))
        )
    return batches
