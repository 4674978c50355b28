"""Streaming star schema loads: full refresh from the latest snapshot, or incremental append."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelstar.concurrency import map_concurrently
from parcelstar.model import (
    FULL_STAR,
    LOCATIONS,
    OWNERS,
    Dimension,
    Field,
    FieldType,
    StarSchema,
    Table,
)
from parcelstar.operators.dimensions import (
    attach_surrogate_key,
    build_dimension,
    extend_dimension,
)
from parcelstar.plans.transform.cleaning import clean
from parcelstar.plans.transform.stars import build_star, select_star_inputs
from parcelstar.schemas import RECORD_SCHEMA
from parcelstar.scratch import checkpointed
from parcelstar.sources.store import TableStore, batch_part
from parcelstar.streaming.landing import Landing

SNAPSHOT_RECORDS = "snapshot_records"

INCREMENTAL_STAR = StarSchema(
    (LOCATIONS, OWNERS),
    Table(
        "fact_table",
        "record_no",
        (
            Field("record_no", FieldType.KEY),
            Field(LOCATIONS.key, FieldType.KEY),
            Field(OWNERS.key, FieldType.KEY),
            Field("last_sale_price", FieldType.NUMBER),
        ),
    ),
)


def refresh_star(landing: Landing, store: TableStore) -> None:
    """Rebuild the full star schema from the latest snapshot, including its late records. Ignore older snapshots."""
    landing.apply_batches(
        landing.follow(store.spark, RECORD_SCHEMA), store, _refresh_star_batch
    )


def _refresh_star_batch(store: TableStore, batch: DataFrame, batch_id: int) -> None:
    latest_date = batch.agg(F.max("snapshot_date").cast("string")).first()[0]
    published_date = store.notes.get("snapshot_date")
    if published_date and (latest_date is None or latest_date < published_date):
        store.commit({}, batch_id=batch_id)
        return
    lineage_columns = ["record_no", "snapshot_date"]
    cleaned = select_star_inputs(
        clean(batch.where(F.col("snapshot_date") == F.lit(latest_date))),
        FULL_STAR,
        lineage_columns,
    )
    snapshot_files = store.write(SNAPSHOT_RECORDS, cleaned, batch_part(batch_id))
    if latest_date == published_date:
        snapshot_files = store.extended(SNAPSHOT_RECORDS, snapshot_files)
    star_files = store.write_all(
        build_star(store.open(snapshot_files), FULL_STAR, lineage=lineage_columns)
    )
    store.commit(
        {SNAPSHOT_RECORDS: snapshot_files, **star_files},
        notes={"snapshot_date": latest_date},
        batch_id=batch_id,
    )


def append_to_star(landing: Landing, store: TableStore) -> None:
    """Append a fact for each record that has a sale date.

    New locations and owners are assigned the next surrogate keys. Existing keys never change.
    """
    cleaned = clean(landing.follow(store.spark, RECORD_SCHEMA))
    star_inputs = cleaned.select(
        "record_no", "last_sale_price", *LOCATIONS.identity, *OWNERS.identity
    )
    landing.apply_batches(star_inputs, store, _append_star_batch)


def _append_star_batch(store: TableStore, batch: DataFrame, batch_id: int) -> None:
    """Append new dimension members and facts in a single commit to preserve referential integrity."""
    records = checkpointed(batch)
    star = INCREMENTAL_STAR

    def resolve_members(dimension: Dimension) -> DataFrame:
        if dimension.name not in store:
            return build_dimension(
                records, dimension.identity, dimension.key
            ).withColumn("is_new", F.lit(True))
        return extend_dimension(
            records, store.read(dimension.name), dimension.identity, dimension.key
        )

    new_members, facts = {}, records
    for dimension, members in zip(
        star.dimensions, map_concurrently(store.spark, resolve_members, star.dimensions)
    ):
        new_members[dimension.name] = members.where("is_new").select(*dimension.columns)
        facts = attach_surrogate_key(facts, members, dimension.identity, dimension.key)
    store.commit_batch(
        batch_id, {**new_members, star.facts.name: facts.select(*star.facts.columns)}
    )
