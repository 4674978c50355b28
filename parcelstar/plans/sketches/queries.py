"""Query entry points for approximate aggregations and audit sampling over the records in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from parcelstar.plans.sketches import estimates, sampling
from parcelstar.plans.transform.cleaning import clean
from parcelstar.sources.store import TableStore
from parcelstar.sources.tables import read_records, ensure_min_partitions


def approx_dimension_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each dimension's cardinality without building the star schema."""
    return estimates.estimate_dimension_sizes(
        clean(ensure_min_partitions(read_records(spark, data_dir)))
    )


def approx_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate price percentiles per state and property type, for use in range sliders."""
    return estimates.estimate_price_percentiles(read_records(spark, data_dir))


def approx_frequent_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters per column, including every value in at least 0.2% of records and none below 0.1%."""
    return estimates.estimate_frequent_values(read_records(spark, data_dir))


def approx_snapshot_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct properties covered by the randomly sampled daily snapshots."""
    store = TableStore.in_scratch(spark, "coverage")
    estimates.store_coverage_sketches(store, read_records(spark, data_dir))
    return estimates.estimate_daily_coverage(store)


def audit_sample_by_county(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample up to 20 properties per county for manual audit, with sampling weights."""
    return sampling.draw_audit_sample(read_records(spark, data_dir))
