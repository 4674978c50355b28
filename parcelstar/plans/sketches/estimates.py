"""Single-pass approximate aggregations that shuffle only sketches, regardless of input size."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from parcelstar.functions.columns import alias_columns
from parcelstar.model import FULL_STAR, StarSchema
from parcelstar.plans.records import filter_dated_records, owner_name, type_or_default
from parcelstar.sources.store import TableStore

COVERAGE_SKETCHES = "coverage_sketches"

# 2^14 HyperLogLog (HLL) registers give distinct counts a standard error of 0.8%.
_REGISTER_BITS = 14

# Maximum rank error of approximate quantiles, as a fraction of the row count.
_RANK_ERROR = 0.001

# Tracking this many items bounds each value's count error to 0.03% of the row count.
_MAX_TRACKED_ITEMS = 10_000

# Per-partition frequency sketches are first merged into this many groups, so that no single task reads them all.
_MERGE_GROUPS = 100


def estimate_dimension_sizes(
    cleaned: DataFrame, star: StarSchema = FULL_STAR
) -> DataFrame:
    """Estimate each dimension's cardinality per snapshot and overall. Overall rows have a NULL ``snapshot_date``."""
    sketches = {}
    for dimension in star.dimensions:
        # xxhash64 skips NULLs, so ('a', NULL) and (NULL, 'a') would collide without the null flags.
        key_hash = F.xxhash64(
            *dimension.identity, *(F.isnull(name) for name in dimension.identity)
        )
        sketches[dimension.label] = F.hll_sketch_agg(key_hash, _REGISTER_BITS)
    daily_sketches = cleaned.groupBy("snapshot_date").agg(
        *alias_columns(records="count(*)", **sketches)
    )
    unpivoted = daily_sketches.unpivot(
        ["snapshot_date", "records"], list(sketches), "dimension", "sketch"
    )
    with_rollup_rows = unpivoted.withColumn(
        "snapshot_date", F.explode(F.array("snapshot_date", F.lit(None)))
    )
    return with_rollup_rows.groupBy("dimension", "snapshot_date").agg(
        *alias_columns(
            record_count="sum(records)",
            approx_members="hll_sketch_estimate(hll_union_agg(sketch))",
        )
    )


def estimate_price_percentiles(
    records: DataFrame, percentiles: tuple[int, ...] = (10, 50, 90, 99)
) -> DataFrame:
    """Estimate price percentiles per state and property type. Results are observed prices, never interpolated."""
    grouped_sales = (
        filter_dated_records(records)
        .where("last_sale_price > 0")
        .groupBy("state", type_or_default())
    )
    prices = F.percentile_approx(
        "last_sale_price",
        [percentile / 100 for percentile in percentiles],
        int(1 / _RANK_ERROR),
    )
    return grouped_sales.agg(
        F.count("*").alias("sales"),
        *(
            prices[index].alias(f"p{percentile}")
            for index, percentile in enumerate(percentiles)
        ),
    )


def estimate_frequent_values(
    records: DataFrame, min_fraction: float = 0.0015
) -> DataFrame:
    """Find ZIP codes, subdivisions, legal descriptions and owners estimated to occur in at least ``min_fraction`` of rows."""
    fields = records.select(
        "zip_code", "subdivision", "legal_description", owner_name()
    )
    partial_sketches = fields.groupBy(F.spark_partition_id() % _MERGE_GROUPS).agg(
        *alias_columns(
            records="count(*)",
            **{
                name: f"approx_top_k_accumulate({name}, {_MAX_TRACKED_ITEMS})"
                for name in fields.columns
            },
        )
    )
    max_candidates = min(2 * int(1 / min_fraction), _MAX_TRACKED_ITEMS)
    top_k_sql = f"approx_top_k_estimate(approx_top_k_combine(sketch, {_MAX_TRACKED_ITEMS}), {max_candidates})"
    by_field = partial_sketches.unpivot(
        "records", fields.columns, "field_name", "sketch"
    ).groupBy("field_name")
    value_counts = by_field.agg(
        *alias_columns(records="sum(records)", top=top_k_sql)
    ).select("field_name", "records", F.inline("top"))
    frequent_values = value_counts.where(
        f"item IS NOT NULL AND count >= records * {min_fraction}"
    )
    return frequent_values.selectExpr(
        "field_name", "item AS field_value", "count AS approx_count"
    )


def store_coverage_sketches(store: TableStore, records: DataFrame) -> None:
    """Upsert one HLL sketch of property ids per snapshot date in ``records``, replacing any stored for that date."""
    sketches = records.groupBy("snapshot_date").agg(
        *alias_columns(
            record_count="count(*)",
            sketch=f"hll_sketch_agg(nullif(property_id, ''), {_REGISTER_BITS})",
        )
    )
    if COVERAGE_SKETCHES in store:
        incoming_dates = records.select("snapshot_date").distinct()
        sketches = sketches.unionByName(
            store.read(COVERAGE_SKETCHES).join(incoming_dates, "snapshot_date", "anti")
        )
    store.publish(COVERAGE_SKETCHES, sketches)


def estimate_daily_coverage(store: TableStore) -> DataFrame:
    """Estimate daily, trailing 7-day and cumulative distinct property counts. The windows read only one sketch per day."""
    date_window = Window.orderBy(F.unix_date("snapshot_date"))
    merged_sketch = F.hll_union_agg("sketch")
    return store.read(COVERAGE_SKETCHES).select(
        "snapshot_date",
        "record_count",
        *alias_columns(
            approx_day=F.hll_sketch_estimate("sketch"),
            approx_week=F.hll_sketch_estimate(
                merged_sketch.over(date_window.rangeBetween(-6, 0))
            ),
            approx_total=F.hll_sketch_estimate(
                merged_sketch.over(
                    date_window.rangeBetween(Window.unboundedPreceding, 0)
                )
            ),
        ),
    )


def estimate_distinct_properties(
    store: TableStore, start_date: dt.date, end_date: dt.date
) -> int:
    """Estimate the distinct property count over an inclusive date range, using only the stored sketches."""
    daily_sketches = store.read(COVERAGE_SKETCHES).where(
        F.col("snapshot_date").between(start_date, end_date)
    )
    return daily_sketches.agg(F.hll_sketch_estimate(F.hll_union_agg("sketch"))).first()[
        0
    ]
