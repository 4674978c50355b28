"""Convert delete requests into fact tombstones for downstream warehouse replicas to consume."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame

from parcelstar.model import FACTS, FULL_STAR
from parcelstar.operators.constraints import (
    MEMBER_KEY_COLUMNS,
    union_dimension_keys,
    unpivot_foreign_keys,
)
from parcelstar.operators.joins import prefilter_by_keys
from parcelstar.operators.ranking import first_row_per_group
from parcelstar.operators.salting import skew_aware_lookup
from parcelstar.schemas import DELETE_REQUEST_SCHEMA
from parcelstar.scratch import checkpointed
from parcelstar.sources.keyed_table import KeyedTable
from parcelstar.sources.store import TableStore
from parcelstar.streaming.landing import Landing

TOMBSTONES = "tombstones"

_REQUEST_ORDER = ["deleted_at", "request_id"]


def unpivot_fact_foreign_keys(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Unpivot each fact's foreign keys in the full star schema, keeping those that match a dimension member."""
    dimension_keys = union_dimension_keys(
        {dimension.key: tables[dimension.name] for dimension in FULL_STAR.dimensions}
    )
    foreign_keys = unpivot_foreign_keys(
        tables[FACTS.name], FULL_STAR.foreign_keys, [FACTS.key]
    )
    return skew_aware_lookup(
        foreign_keys, dimension_keys, MEMBER_KEY_COLUMNS, FACTS.key, "semi"
    )


def tombstones(store: TableStore) -> KeyedTable:
    """Return the tombstone table maintained by ``track_tombstones``."""
    return KeyedTable(store, TOMBSTONES, FACTS.key)


def track_tombstones(
    landing: Landing, store: TableStore, memberships: DataFrame
) -> None:
    """Upsert a tombstone with the earliest delete request for each affected fact.

    An earlier request that arrives late replaces the stored one. Each batch is first deduplicated to the earliest
    request per dimension member, so repeated requests do not fan out the join.
    """

    def upsert_tombstones(store: TableStore, batch: DataFrame, batch_id: int) -> None:
        requested_members = unpivot_foreign_keys(
            batch, FULL_STAR.foreign_keys, _REQUEST_ORDER
        )
        earliest_requests = checkpointed(
            first_row_per_group(requested_members, MEMBER_KEY_COLUMNS, _REQUEST_ORDER)
        )
        affected_facts = checkpointed(
            prefilter_by_keys(memberships, earliest_requests, MEMBER_KEY_COLUMNS)
        )
        updates = skew_aware_lookup(
            affected_facts, earliest_requests, MEMBER_KEY_COLUMNS, FACTS.key, "inner"
        )
        updates = updates.select(FACTS.key, "request_id", "deleted_at")
        pending_files = tombstones(store).merge(
            updates,
            lambda df: first_row_per_group(df, [FACTS.key], _REQUEST_ORDER),
            batch_id,
        )
        store.commit(pending_files, batch_id=batch_id)

    requests = landing.follow(store.spark, DELETE_REQUEST_SCHEMA).withColumnRenamed(
        "requested_at", "deleted_at"
    )
    landing.apply_batches(requests, store, upsert_tombstones)
