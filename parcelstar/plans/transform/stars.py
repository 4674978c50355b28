"""Build a fact table and its dimensions from cleaned records."""

from __future__ import annotations

import datetime as dt
from collections.abc import Collection, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelstar.concurrency import map_concurrently
from parcelstar.functions.columns import alias_columns
from parcelstar.functions.dates import calendar_parts
from parcelstar.model import DATES, FULL_STAR, Dimension, StarSchema
from parcelstar.operators.dimensions import (
    attach_surrogate_key,
    build_dimension,
    join_dimensions,
)
from parcelstar.operators.joins import broadcast_if_small
from parcelstar.operators.numbering import number_rows
from parcelstar.operators.ordered_groups import OrderedGroups, row_number
from parcelstar.plans.transform.cleaning import clean
from parcelstar.scratch import (
    checkpointed,
    removing_scratch_tables,
    materialize_as_parquet,
)
from parcelstar.sources.csv_export import CsvExport
from parcelstar.sources.store import TableStore


def select_star_inputs(
    cleaned_df: DataFrame, star: StarSchema, keep: Sequence[str]
) -> DataFrame:
    """Select the columns needed to build the star schema, plus those in ``keep``."""
    required_columns = {
        *keep,
        *star.facts.columns,
        *(name for dimension in star.dimensions for name in dimension.identity),
    }
    return cleaned_df.select(
        *(name for name in cleaned_df.columns if name in required_columns)
    )


def materialize_star_inputs(
    cleaned_df: DataFrame,
    star: StarSchema = FULL_STAR,
    keep: Sequence[str] = ("record_no",),
) -> DataFrame:
    """Materialize the result of ``select_star_inputs`` as Parquet.

    The build scans the inputs once per dimension and again for the facts. Parquet allows column pruning on each scan.
    """
    return materialize_as_parquet(select_star_inputs(cleaned_df, star, keep))


def build_dimension_members(
    cleaned_df: DataFrame,
    dimension: Dimension,
    order_column: str = "record_no",
    within: Sequence[str] = (),
) -> DataFrame:
    """Return each dimension member's attributes, surrogate key, first ``order_column`` value and record count."""
    members_df = build_dimension(
        cleaned_df, dimension.identity, dimension.key, order_column, within
    )
    derived_columns = calendar_parts("sale_time") if dimension == DATES else {}
    return members_df.withColumns(derived_columns).select(
        *within,
        *dimension.identity,
        *derived_columns,
        dimension.key,
        f"first_{order_column}",
        "record_count",
    )


def store_dimension(
    cleaned_df: DataFrame, dimension: Dimension, store: TableStore
) -> None:
    """Store a single dimension, together with a table that maps each record to its surrogate key."""
    records = checkpointed(cleaned_df.select("record_no", *dimension.identity))
    members_df = build_dimension_members(records, dimension)
    keys_df = attach_surrogate_key(
        records, members_df, dimension.identity, dimension.key
    ).select("record_no", dimension.key)
    store.commit(
        store.write_all({dimension.name: members_df, f"{dimension.name}_keys": keys_df})
    )


def build_star(
    cleaned_df: DataFrame,
    star: StarSchema = FULL_STAR,
    order_column: str = "record_no",
    within: Sequence[str] = (),
    lineage: Sequence[str] = ("record_no",),
) -> dict[str, DataFrame]:
    """Return the star's tables by name, with one fact per cleaned record. Text and sale timestamps are unchanged.

    ``order_column`` is a unique integer column. It orders the members and serves as ``fact_id``, which is therefore
    unique and deterministic. Facts also retain the ``lineage`` columns. With ``within``, a separate star is built for
    each group of records. Call ``materialize_star_inputs`` first if the records are expensive to clean.
    """

    def build_members_and_keys(dimension: Dimension) -> tuple[DataFrame, DataFrame]:
        members_df = build_dimension_members(
            cleaned_df, dimension, order_column, within
        )
        natural_key = [*within, *dimension.identity]
        keyed_df = attach_surrogate_key(
            cleaned_df.select(order_column, *natural_key),
            members_df,
            natural_key,
            dimension.key,
            order_column,
        )
        return _select_table_columns(
            members_df, *within, *dimension.columns
        ), keyed_df.select(order_column, dimension.key)

    # Each dimension shuffles only its own attributes. Keys are joined back on order_column, so measures shuffle only once.
    tables, facts_df = {}, cleaned_df
    for dimension, (members_df, keys_df) in zip(
        star.dimensions,
        map_concurrently(
            cleaned_df.sparkSession, build_members_and_keys, star.dimensions
        ),
    ):
        tables[dimension.name], facts_df = members_df, facts_df.join(
            keys_df, order_column, "left"
        )
    facts_df = facts_df.withColumn(star.facts.key, F.col(order_column))
    return {
        **tables,
        star.facts.name: _select_table_columns(
            facts_df, *lineage, *within, *star.facts.columns
        ),
    }


def _select_table_columns(df: DataFrame, *columns: str) -> DataFrame:
    return df.withColumnRenamed("sale_time", "last_sale_date").select(*columns)


def with_dimension_attributes(
    tables: Mapping[str, DataFrame], star: StarSchema, attributes: Sequence[str]
) -> DataFrame:
    """Add the requested dimension attributes to the facts, joining only the dimensions that provide them."""
    facts_df = tables[star.facts.name]
    missing_attributes = [name for name in attributes if name not in facts_df.columns]
    dimensions_to_join = {}
    for dimension in star.dimensions:
        if columns := [
            name for name in dimension.attributes if name in missing_attributes
        ]:
            dimensions_to_join[dimension.key] = tables[dimension.name].select(
                dimension.key, *columns
            )
    return join_dimensions(facts_df, dimensions_to_join, star.facts.key).select(
        *facts_df.columns, *missing_attributes
    )


def write_draft_export(
    tables: Mapping[str, DataFrame], star: StarSchema, export: CsvExport
) -> str:
    """Write the star's tables as CSV with headers. Once published, they replace any previous export as a whole."""
    return export.write(
        {
            table.csv_name: tables[table.name].select(*table.columns)
            for table in star.tables
        }
    )


@removing_scratch_tables()
def backfill(
    records: DataFrame, store: TableStore, days: Collection[dt.date] | None = None
) -> None:
    """Build and store an independent star per snapshot, as the daily job would, for all snapshots or only ``days``.

    All days are built by the same Spark jobs. Each day overwrites only its own partition of the six tables.
    """
    if days is None:
        days = [
            row.snapshot_date
            for row in records.select("snapshot_date").distinct().collect()
        ]
    else:
        records = records.where(F.col("snapshot_date").isin(list(days)))
    tables = build_star(
        materialize_star_inputs(clean(records), keep=["record_no", "snapshot_date"]),
        within=["snapshot_date"],
    )
    write_results = map_concurrently(
        store.spark,
        lambda name: store.write_parts(name, tables[name], "snapshot_date"),
        tables,
    )
    store.commit(
        dict(zip(tables, write_results)), parts={day.isoformat() for day in days}
    )


def with_hashed_id(records: DataFrame, hex_digits: int = 15) -> DataFrame:
    """Add ``record_id``, a hash of the source id and its occurrence number.

    Unlike a row number, it is stable when other records in the batch change. Expect a few dozen hash collisions among
    10^10 records. The first record of each collision keeps the hash, and the others get fallback ids -1, -2, and so on.
    """
    source_df = records.withColumn("_source_id", F.coalesce("property_id", F.lit("")))
    numbered_df = (
        OrderedGroups.of(source_df, ["_source_id"], ["record_no"])
        .with_columns(_occurrence=row_number())
        .rows()
    )
    digest = F.sha2(F.concat_ws("#", "_source_id", "_occurrence"), 256)
    record_id = F.conv(F.substring(digest, 1, hex_digits), 16, 10).cast("bigint")
    hashed_df = materialize_as_parquet(
        numbered_df.withColumn("record_id", record_id).drop("_source_id", "_occurrence")
    )
    hash_counts_df = hashed_df.groupBy("record_id").agg(
        *alias_columns(_first="min(record_no)", _holders="count(*)")
    )
    collisions_df = hashed_df.join(
        broadcast_if_small(hash_counts_df.where("_holders > 1")), "record_id"
    ).where("record_no > _first")
    fallback_ids_df = broadcast_if_small(
        number_rows(collisions_df.select("record_no"), ["record_no"], "_spare")
    )
    resolved_df = hashed_df.join(fallback_ids_df, "record_no", "left").withColumn(
        "record_id", F.expr("nvl(-_spare, record_id)")
    )
    return resolved_df.select(*hashed_df.columns)
