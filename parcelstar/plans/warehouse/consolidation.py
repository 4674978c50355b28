"""Consolidate a full and a compact star schema with independently assigned surrogate keys into one warehouse."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame

from parcelstar.concurrency import map_concurrently
from parcelstar.functions.columns import alias_columns
from parcelstar.model import COMPACT_STAR, FACTS, FULL_STAR, Dimension
from parcelstar.operators.dimensions import (
    attach_surrogate_key,
    extend_dimension,
    join_dimensions,
)
from parcelstar.operators.numbering import number_rows
from parcelstar.plans.warehouse.loading import Warehouse
from parcelstar.plans.warehouse.screening import FULL_BLANKS, FULL_RULES, typed_columns
from parcelstar.scratch import removing_scratch_tables

FACT_LINEAGE_COLUMNS = ("source", "source_fact_id")

_FULL_DIMENSIONS = {dimension.name: dimension for dimension in FULL_STAR.dimensions}


@removing_scratch_tables()
def consolidate(
    full: Mapping[str, DataFrame], compact: Mapping[str, DataFrame], target: Warehouse
) -> None:
    """Overwrite ``target``, a full star, with all dimension members and facts of two loaded stars.

    The full star's members keep their keys. A compact member that matches any of them after normalization takes the
    smallest matching key; the rest get the next keys in sequence. Facts get new ids, with ``source`` and
    ``source_fact_id`` for lineage. Columns missing from the compact star, such as owners and taxes, are NULL.
    """

    def merge_dimension(dimension: Dimension) -> tuple[DataFrame, DataFrame]:
        full_dimension = _FULL_DIMENSIONS[dimension.name]
        compact_df = compact[dimension.name]
        old_key = f"old_{dimension.key}"
        existing_df = full[full_dimension.name].select(*full_dimension.columns)
        members_df = compact_df.select(
            *alias_columns(**typed_columns(compact_df, dimension, FULL_BLANKS))
        )
        members_df = members_df.withColumnRenamed(dimension.key, old_key)
        extended_df = extend_dimension(
            members_df,
            existing_df,
            full_dimension.attributes,
            full_dimension.key,
            old_key,
        )
        key_mapping_df = attach_surrogate_key(
            members_df,
            extended_df,
            full_dimension.attributes,
            full_dimension.key,
            old_key,
        ).select(old_key, full_dimension.key)
        return (
            existing_df.union(
                extended_df.where("is_new").select(*full_dimension.columns)
            ),
            key_mapping_df,
        )

    dimension_dfs, key_mappings = zip(
        *map_concurrently(target.store.spark, merge_dimension, COMPACT_STAR.dimensions)
    )
    old_keys = {
        dimension.key: f"old_{dimension.key}" for dimension in COMPACT_STAR.dimensions
    }
    compact_facts_df = compact[FACTS.name].withColumnsRenamed(old_keys)
    remapped_df = join_dimensions(
        compact_facts_df, dict(zip(old_keys.values(), key_mappings)), FACTS.key
    )
    facts_df = _with_lineage(full[FACTS.name], "full").unionByName(
        _with_lineage(remapped_df, "compact"), allowMissingColumns=True
    )
    merged_dimensions = {
        dimension.name: df
        for dimension, df in zip(COMPACT_STAR.dimensions, dimension_dfs)
    }
    target.load(
        {
            **full,
            **merged_dimensions,
            FACTS.name: number_rows(facts_df, FACT_LINEAGE_COLUMNS, FACTS.key),
        },
        FULL_RULES,
        FACT_LINEAGE_COLUMNS,
    )


def _with_lineage(facts_df: DataFrame, source: str) -> DataFrame:
    available_columns = [name for name in FACTS.attributes if name in facts_df.columns]
    return facts_df.select(
        *alias_columns(source=f"'{source}'", source_fact_id=FACTS.key),
        *available_columns,
    )
