"""Window functions over groups that may be too large for one task.

A standard window sends an entire group to one task, and adaptive query execution cannot split it. ``OrderedGroups``
first checks for skewed groups. Non-skewed groups use a standard window. Skewed groups are range-partitioned into slices
by their sort order; the window runs within each slice, and the state it needs from other slices (row counts, last row,
maximum) is joined in from a summary table with one row per slice. Both paths produce the same result.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from parcelstar.operators.joins import lookup_join
from parcelstar.scratch import checkpointed
from parcelstar.session import get_max_group_rows

_HISTOGRAM_BUCKETS = 4096
_SKEW_FACTOR = 4


@dataclass(frozen=True)
class SlicedWindowFunction:
    """A window function decomposed into four steps so that it can be evaluated per slice."""

    inside_slice: Callable[[WindowSpec], Column]
    slice_summary: Callable[[Column], Column]
    carried_in: Callable[[str, WindowSpec], Column]
    combined: Callable[[Column, Column], Column]


def _preceding_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def _unbounded_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)


def row_number() -> SlicedWindowFunction:
    """Compute the 1-based row number within the group."""
    return SlicedWindowFunction(
        inside_slice=lambda window: F.row_number().over(window).cast("bigint"),
        slice_summary=lambda order: F.count("*"),
        carried_in=lambda size_col, window: F.sum(size_col).over(
            _preceding_frame(window)
        ),
        combined=lambda local, carry: local + F.coalesce(carry, F.lit(0)),
    )


def group_size() -> SlicedWindowFunction:
    """Count the rows in the group."""
    return SlicedWindowFunction(
        inside_slice=lambda window: F.count("*").over(_unbounded_frame(window)),
        slice_summary=lambda order: F.count("*"),
        carried_in=lambda size_col, window: F.sum(size_col).over(
            _unbounded_frame(window)
        ),
        combined=lambda local, carry: F.coalesce(carry, local),
    )


def previous_row(*columns: str) -> SlicedWindowFunction:
    """Get the previous row's ``columns`` as a struct, or NULL for the first row of a group."""
    return SlicedWindowFunction(
        inside_slice=lambda window: F.lag(F.struct(*columns)).over(window),
        slice_summary=lambda order: F.max_by(F.struct(*columns), order),
        carried_in=lambda last_row_col, window: F.lag(last_row_col).over(window),
        combined=F.coalesce,
    )


def next_row(*columns: str) -> SlicedWindowFunction:
    """Get the next row's ``columns`` as a struct, or NULL for the last row of a group."""
    return SlicedWindowFunction(
        inside_slice=lambda window: F.lead(F.struct(*columns)).over(window),
        slice_summary=lambda order: F.min_by(F.struct(*columns), order),
        carried_in=lambda first_row_col, window: F.lead(first_row_col).over(window),
        combined=F.coalesce,
    )


def max_preceding(column: str) -> SlicedWindowFunction:
    """Compute the maximum of ``column`` over the preceding rows in the group."""
    return SlicedWindowFunction(
        inside_slice=lambda window: F.max(column).over(_preceding_frame(window)),
        slice_summary=lambda order: F.max(column),
        carried_in=lambda max_col, window: F.max(max_col).over(
            _preceding_frame(window)
        ),
        combined=F.greatest,
    )


@dataclass(frozen=True)
class OrderedGroups:
    """Grouped rows with a unique ascending order per group. Operations chained on one instance reuse its shuffle."""

    by: Sequence[str]
    order: Sequence[str]
    ordinary: DataFrame
    sliced: DataFrame | None

    @classmethod
    def of(
        cls, df: DataFrame, by: Sequence[str], order: Sequence[str]
    ) -> OrderedGroups:
        """Detect and slice skewed groups. This adds a scan of ``df``, so checkpoint it if it is costly to recompute."""
        bucket = F.pmod(F.xxhash64(*by), F.lit(_HISTOGRAM_BUCKETS))
        skewed_buckets = _find_skewed_buckets(df, bucket)
        if not skewed_buckets:
            return cls(by, order, df, None)
        is_skewed = bucket.isin(skewed_buckets)
        sliced = (
            df.where(is_skewed)
            .repartitionByRange(*by, *order)
            .withColumn("_slice", F.spark_partition_id())
        )
        return cls(by, order, df.where(~is_skewed), checkpointed(sliced))

    def with_columns(self, **window_funcs: SlicedWindowFunction) -> OrderedGroups:
        """Add one column per window function."""
        window = Window.partitionBy(*self.by).orderBy(*self.order)
        ordinary = self.ordinary.withColumns(
            {name: func.inside_slice(window) for name, func in window_funcs.items()}
        )
        return replace(
            self,
            ordinary=ordinary,
            sliced=None if self.sliced is None else self._scan_slices(window_funcs),
        )

    def where(self, condition: Column | str) -> OrderedGroups:
        """Filter rows by ``condition``. Subsequent window functions see only the remaining rows."""
        sliced = None if self.sliced is None else self.sliced.where(condition)
        return replace(self, ordinary=self.ordinary.where(condition), sliced=sliced)

    def rows(self) -> DataFrame:
        """Return all rows, including the columns added so far."""
        return (
            self.ordinary
            if self.sliced is None
            else self.ordinary.unionByName(self.sliced.drop("_slice"))
        )

    def _scan_slices(self, window_funcs: dict[str, SlicedWindowFunction]) -> DataFrame:
        keys = [*self.by, "_slice"]
        cross_slice_window = Window.partitionBy(*self.by).orderBy("_slice")
        slice_window = Window.partitionBy(*keys).orderBy(*self.order)
        carry_cols = {name: f"_carried_{name}" for name in window_funcs}
        summaries = self.sliced.groupBy(*keys).agg(
            *(
                func.slice_summary(F.struct(*self.order)).alias(name)
                for name, func in window_funcs.items()
            )
        )
        carry_values = summaries.select(
            *keys,
            *(
                func.carried_in(name, cross_slice_window).alias(carry_cols[name])
                for name, func in window_funcs.items()
            ),
        )
        results = {
            name: func.combined(
                func.inside_slice(slice_window), F.col(carry_cols[name])
            )
            for name, func in window_funcs.items()
        }
        return (
            lookup_join(self.sliced, carry_values, keys)
            .withColumns(results)
            .drop(*carry_cols.values())
        )


def _find_skewed_buckets(df: DataFrame, bucket: Column) -> list[int]:
    """Return the oversized hash buckets. Counting a fixed set of buckets bounds group sizes without shuffling groups."""
    bucket_sizes = dict(df.groupBy(bucket).count().collect())
    threshold = max(
        get_max_group_rows(df.sparkSession),
        _SKEW_FACTOR * sum(bucket_sizes.values()) / _HISTOGRAM_BUCKETS,
    )
    return sorted(index for index, size in bucket_sizes.items() if size > threshold)
