"""Replay the tables in a data directory through the streaming jobs, writing to the shared scratch directory."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelstar.model import FACTS, FULL_STAR, LOCATIONS, OWNERS
from parcelstar.plans.transform.stars import with_dimension_attributes
from parcelstar.plans.warehouse.maintenance import deduplicate_by_primary_key
from parcelstar.scratch import checkpointed
from parcelstar.sources.tables import (
    read_delete_requests,
    read_records,
    read_responses,
    read_staged_star,
)
from parcelstar.streaming import deletes, health, sales, stars
from parcelstar.streaming.landing import replay


def _read_sale_records(
    spark: SparkSession, data_dir: str, *extra_columns: str
) -> DataFrame:
    return read_records(spark, data_dir).select(
        "record_no", "last_sale_date", "last_sale_price", *extra_columns
    )


def refresh_on_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the star schema as snapshots arrive, and return the latest facts with sale time, address and owner."""
    store = replay(read_records(spark, data_dir), "record_no", stars.refresh_star)
    facts = with_dimension_attributes(
        store.read_all(),
        FULL_STAR,
        ["last_sale_date", "formatted_address", "owner_name"],
    )
    return facts.select(
        "record_no",
        "snapshot_date",
        *FULL_STAR.foreign_keys,
        F.col("last_sale_date").alias("sale_time"),
        "formatted_address",
        "owner_name",
        "last_sale_price",
    )


def stream_append_star(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load a star schema incrementally, and return its facts with location and owner attributes."""
    records = _read_sale_records(
        spark, data_dir, *LOCATIONS.identity, "owner", "owner_occupied"
    )
    store = replay(records, "record_no", stars.append_to_star)
    attributes = [*LOCATIONS.attributes, *OWNERS.attributes]
    facts = with_dimension_attributes(
        store.read_all(), stars.INCREMENTAL_STAR, attributes
    )
    return facts.select(
        "record_no",
        *stars.INCREMENTAL_STAR.foreign_keys,
        *attributes,
        "last_sale_price",
    )


def stream_distinct_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sales with a positive price, deduplicated across all batches."""
    records = _read_sale_records(spark, data_dir, "property_id")
    return replay(records, "record_no", sales.pass_on_distinct_sales).read(
        sales.DISTINCT_SALES
    )


def stream_new_sale_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the records in which a known property has a later sale than any previously seen for it."""
    records = _read_sale_records(spark, data_dir, "property_id", "owner")
    return replay(records, "record_no", sales.raise_sale_alerts).read(sales.ALERTS)


def stream_fetch_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the extract's failure and latency metrics in one-hour windows that slide every 15 minutes."""
    return health.read_fetch_health(
        replay(
            read_responses(spark, data_dir), "response_id", health.watch_fetch_health
        )
    )


def stream_cascade_tombstones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a tombstone for each staged fact affected by a delete request, with the earliest matching request."""
    memberships = checkpointed(
        deletes.unpivot_fact_foreign_keys(
            deduplicate_by_primary_key(read_staged_star(spark, data_dir), [FACTS])
        )
    )
    job = partial(deletes.track_tombstones, memberships=memberships)
    return deletes.tombstones(
        replay(read_delete_requests(spark, data_dir), "request_id", job)
    ).read()
