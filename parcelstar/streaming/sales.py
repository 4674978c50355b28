"""Streaming jobs that deduplicate sales and raise alerts when a known property has a newer sale."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelstar.operators.joins import prefilter_by_keys
from parcelstar.operators.ordered_groups import OrderedGroups, max_preceding
from parcelstar.plans.records import (
    filter_dated_records,
    filter_identified_records,
    owner_name,
)
from parcelstar.schemas import RECORD_SCHEMA
from parcelstar.scratch import checkpointed
from parcelstar.sources.store import TableStore, batch_part
from parcelstar.streaming.landing import Landing
from parcelstar.streaming.repeats import deduplicate_stream

DISTINCT_SALES = "distinct_sales"
ALERTS = "alerts"
FIRST_SIGHTINGS = "first_sightings"

_SIGHTING_COLUMNS = ["record_no", "property_id", "sale_time"]


def pass_on_distinct_sales(landing: Landing, store: TableStore) -> None:
    """Append each sale with a positive price once, dropping duplicates however late they arrive.

    A corrected price produces a new row.
    """
    sales = filter_dated_records(
        filter_identified_records(landing.follow(store.spark, RECORD_SCHEMA))
    ).where("last_sale_price > 0")
    landing.apply_batches(
        deduplicate_stream(sales.select("property_id", "sale_time", "last_sale_price")),
        store,
        _commit_sales_batch,
    )


def _commit_sales_batch(store: TableStore, batch: DataFrame, batch_id: int) -> None:
    store.commit_batch(batch_id, {DISTINCT_SALES: batch})


def raise_sale_alerts(landing: Landing, store: TableStore) -> None:
    """Append an alert for each record whose sale time is later than any previously seen for its property.

    Input must arrive in ``record_no`` order. Each property's state is its first record and its alerts, both stored in
    append-only tables. Unlike keyed streaming state, this allows a skewed property key to be split across tasks.
    """
    records = filter_dated_records(
        filter_identified_records(landing.follow(store.spark, RECORD_SCHEMA))
    )
    landing.apply_batches(
        records.select(*_SIGHTING_COLUMNS, "last_sale_price", owner_name()),
        store,
        _commit_alerts_batch,
    )


def _commit_alerts_batch(store: TableStore, batch: DataFrame, batch_id: int) -> None:
    columns_by_table = {
        ALERTS: [
            *_SIGHTING_COLUMNS,
            "previous_sale_time",
            "last_sale_price",
            "owner_name",
        ],
        FIRST_SIGHTINGS: _SIGHTING_COLUMNS,
    }
    records = batch.withColumn("is_new", F.lit(True))
    if ALERTS in store:
        history = (
            store.read(ALERTS)
            .select(*_SIGHTING_COLUMNS)
            .union(store.read(FIRST_SIGHTINGS))
        )
        matching_history = prefilter_by_keys(history, batch, ["property_id"])
        records = checkpointed(
            records.unionByName(matching_history, allowMissingColumns=True)
        )
    by_property = OrderedGroups.of(records, ["property_id"], ["record_no"])
    with_previous_sale = by_property.with_columns(
        previous_sale_time=max_preceding("sale_time")
    ).rows()
    new_sales = with_previous_sale.where(
        "is_new AND (previous_sale_time IS NULL OR sale_time > previous_sale_time)"
    ).drop("is_new")
    target_table = F.when(
        F.col("previous_sale_time").isNull(), FIRST_SIGHTINGS
    ).otherwise(ALERTS)
    pending_files = store.write_routed(
        new_sales, target_table, columns_by_table, F.lit(batch_part(batch_id))
    )
    store.commit(
        {name: store.extended(name, files) for name, files in pending_files.items()},
        batch_id=batch_id,
    )
