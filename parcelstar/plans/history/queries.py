"""Entry points that run the history jobs on a data directory. Output is written to the shared scratch directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from parcelstar.model import OWNERS
from parcelstar.operators.batches import split_into_batches
from parcelstar.plans.history import incremental, timelines
from parcelstar.plans.warehouse.maintenance import deduplicate_by_primary_key
from parcelstar.sources.store import TableStore
from parcelstar.sources.tables import read_records, read_staged


def upsert_current_properties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the records in batches into a table with one current row per property."""
    store = TableStore.in_scratch(spark, "properties")
    for batch_id, batch in enumerate(
        split_into_batches(read_records(spark, data_dir), "record_no")
    ):
        incremental.upsert_properties(store, batch, batch_id)
    return incremental.current_properties(store).read()


def maintain_sales_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update the sales totals by state and year from the snapshots, and return the final totals."""
    store = TableStore.in_scratch(spark, "sales-summary")
    for batch_id, batch in enumerate(
        split_into_batches(read_records(spark, data_dir), "snapshot_date")
    ):
        incremental.update_sales_summary(store, batch, batch_id)
    return store.read(incremental.SALES_SUMMARY)


def extend_owner_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append new owners to the staged owner dimension and return it with the record count for each key."""
    store = TableStore.in_scratch(spark, "owners")
    owner_dimension = deduplicate_by_primary_key(
        {OWNERS.name: read_staged(spark, data_dir, OWNERS)}, [OWNERS]
    )[OWNERS.name]
    incremental.append_new_owners(store, owner_dimension, read_records(spark, data_dir))
    return incremental.read_owner_usage(store)


def ownership_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store and return each property's owners with their validity periods."""
    periods = timelines.ownership_periods(read_records(spark, data_dir))
    return TableStore.in_scratch(spark, "history").publish("ownership_history", periods)


def merge_tax_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store and return one row per property and tax year, merged from all fetches."""
    yearly_taxes = timelines.tax_history(read_records(spark, data_dir))
    return TableStore.in_scratch(spark, "history").publish("tax_history", yearly_taxes)


def sale_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each property's successive sales with the holding period and price ratio."""
    return timelines.sale_history(read_records(spark, data_dir))


def snapshot_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the properties added, removed or changed in each snapshot."""
    return timelines.diff_snapshots(read_records(spark, data_dir))


def best_known_record(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each property's attributes, with missing values filled from earlier fetches."""
    return timelines.get_last_known_attributes(read_records(spark, data_dir))
