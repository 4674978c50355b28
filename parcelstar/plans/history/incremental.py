"""Tables that are updated incrementally, one batch at a time, instead of being dropped and reloaded.

The batch id is committed together with the batch's changes, so applying a batch is idempotent.
Batches may arrive in any order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelstar.functions.columns import alias_columns
from parcelstar.functions.dates import utc_year
from parcelstar.functions.measures import positive_or_null
from parcelstar.model import OWNERS
from parcelstar.operators.dimensions import attach_surrogate_key, extend_dimension
from parcelstar.operators.joins import lookup_join
from parcelstar.operators.ranking import last_row_per_group
from parcelstar.plans.records import (
    FETCH_ORDER,
    filter_dated_records,
    filter_identified_records,
    owner_name,
    sale_time,
)
from parcelstar.sources.keyed_table import KeyedTable
from parcelstar.sources.store import TableStore

CURRENT_PROPERTIES = "current_properties"
UNIDENTIFIED_RECORDS = "unidentified_records"
CONTRIBUTIONS = "contributions"
SALES_SUMMARY = "sales_summary"
RECORD_OWNERS = "record_owners"


def current_properties(store: TableStore) -> KeyedTable:
    """Return the table maintained by ``upsert_properties``."""
    return KeyedTable(store, CURRENT_PROPERTIES, "property_id")


def upsert_properties(store: TableStore, batch: DataFrame, batch_id: int) -> None:
    """Upsert a batch, keeping the latest fetch of each property. Late-arriving records never overwrite newer data.

    Records without an id are quarantined. The merge is an aggregation, so a hot property key is reduced to
    one row per task before the shuffle.
    """
    if store.has_applied(batch_id):
        return
    value_cols = [
        "record_no",
        "fetched_at",
        "formatted_address",
        "last_sale_price",
        "last_sale_date",
        "owner_name",
    ]
    identified = filter_identified_records(batch).withColumn("owner_name", owner_name())
    incoming = identified.select(
        "property_id",
        *value_cols,
        *alias_columns(first_snapshot="snapshot_date", sightings="1L"),
    )

    def merge_records(df: DataFrame) -> DataFrame:
        latest = F.max_by(F.struct(*value_cols), F.struct(*FETCH_ORDER))
        aggregates = alias_columns(
            latest=latest,
            first_snapshot="min(first_snapshot)",
            sightings="sum(sightings)",
        )
        return (
            df.groupBy("property_id")
            .agg(*aggregates)
            .select("property_id", "latest.*", "first_snapshot", "sightings")
        )

    quarantined = store.write_batch(
        batch_id, {UNIDENTIFIED_RECORDS: batch.where("nvl(property_id, '') = ''")}
    )
    store.commit(
        {
            **current_properties(store).merge(incoming, merge_records, batch_id),
            **quarantined,
        },
        batch_id=batch_id,
    )


def update_sales_summary(store: TableStore, batch: DataFrame, batch_id: int) -> None:
    """Update the sales totals by state and year, using only the latest record of each property.

    A narrow table stores each property's contribution, and a newer record replaces the existing row. Totals are
    recomputed from it rather than adjusted, because a maximum cannot be retracted and adjusted sums could drift.
    This scans the contributions table but does not shuffle it. Earlier snapshots are never reread.
    """
    if store.has_applied(batch_id):
        return
    incoming = filter_identified_records(batch).select(
        "property_id",
        *FETCH_ORDER,
        "state",
        *alias_columns(
            sale_year=utc_year(sale_time()), price=positive_or_null("last_sale_price")
        ),
    )
    contributions = KeyedTable(store, CONTRIBUTIONS, "property_id")
    written = contributions.merge(
        incoming,
        lambda df: last_row_per_group(df, ["property_id"], FETCH_ORDER),
        batch_id,
    )
    groups = (
        contributions.read(written)
        .where("sale_year IS NOT NULL")
        .groupBy("state", "sale_year")
    )
    totals = groups.agg(
        *alias_columns(
            properties="count(*)",
            priced="count(price)",
            total_price="coalesce(sum(price), 0)",
            max_price="max(price)",
        )
    )
    store.commit(
        {**written, SALES_SUMMARY: store.write(SALES_SUMMARY, totals)},
        batch_id=batch_id,
    )


def append_new_owners(
    store: TableStore, owner_dimension: DataFrame, records: DataFrame
) -> None:
    """Append new owners from the dated records to the owner dimension, and store it with each such record's owner key.

    ``owner_dimension`` has one row per key and string values. Existing keys never change; duplicate members resolve
    to the smallest key.
    """
    natural_key = list(OWNERS.identity)
    surrogate_key = OWNERS.key
    existing = owner_dimension.select(surrogate_key, *natural_key).fillna("")
    incoming = filter_dated_records(records).select(
        "record_no",
        *alias_columns(
            owner_name=F.coalesce(owner_name(), F.lit("")),
            owner_occupied="if(owner_occupied, '1.0', '0.0')",
        ),
    )
    referenced_owners = extend_dimension(incoming, existing, natural_key, surrogate_key)
    extended = existing.withColumn("is_new", F.lit(False)).union(
        referenced_owners.where("is_new").select(surrogate_key, *natural_key, "is_new")
    )
    keyed_records = attach_surrogate_key(
        incoming, referenced_owners, natural_key, surrogate_key
    )
    store.commit(
        store.write_all(
            {
                OWNERS.name: extended,
                RECORD_OWNERS: keyed_records.select("record_no", surrogate_key),
            }
        )
    )


def read_owner_usage(store: TableStore) -> DataFrame:
    """Return the stored owner dimension with the number of records referencing each key."""
    record_counts = (
        store.read(RECORD_OWNERS)
        .groupBy(OWNERS.key)
        .agg(F.count("*").alias("record_count"))
    )
    return lookup_join(store.read(OWNERS.name), record_counts, [OWNERS.key]).fillna(
        {"record_count": 0}
    )
