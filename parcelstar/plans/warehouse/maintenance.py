"""Maintenance operations and denormalized views for a star schema.

``tables`` maps each table name to its rows. Dimensions must have one row per key; see ``deduplicate_by_primary_key``.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcelstar.functions.cells import BLANK_CELLS
from parcelstar.functions.columns import alias_columns
from parcelstar.functions.text import null_if_in
from parcelstar.model import DATES, FACTS, Field, FieldType, StarSchema, Table
from parcelstar.operators.constraints import (
    MEMBER_KEY_COLUMNS,
    filter_by_key_column,
    union_dimension_keys,
    unpivot_foreign_keys,
    find_primary_key_violations,
)
from parcelstar.operators.dimensions import join_dimensions
from parcelstar.operators.joins import broadcast_if_small, right_lookup_join
from parcelstar.operators.salting import salted_lookup
from parcelstar.operators.stacking import union_with_label
from parcelstar.plans.warehouse.screening import FULL_BLANKS, typed_columns
from parcelstar.scratch import checkpointed


def deduplicate_by_primary_key(
    tables: Mapping[str, DataFrame], target_tables: Sequence[Table]
) -> dict[str, DataFrame]:
    """Keep only the first row per non-NULL primary key in each of ``target_tables``. Other tables are unchanged.

    Duplicates are detected on the key columns alone, which avoids shuffling the full rows.
    """
    key_dfs = {
        table.key: tables[table.name].select("line_no", *alias_columns(key=table.key))
        for table in target_tables
    }
    violations_df = find_primary_key_violations(
        union_with_label(key_dfs, "key_column"), "key", within=["key_column"]
    )
    first_occurrences_df = broadcast_if_small(
        violations_df.select(*MEMBER_KEY_COLUMNS, "first_line_no")
    )

    def deduplicate(table: Table) -> DataFrame:
        non_null_df = tables[table.name].where(f"{table.key} IS NOT NULL")
        joined_df = non_null_df.join(
            filter_by_key_column(first_occurrences_df, table.key), table.key, "left"
        )
        return joined_df.where(
            "first_line_no IS NULL OR first_line_no = line_no"
        ).select(*non_null_df.columns)

    return {**tables, **{table.name: deduplicate(table) for table in target_tables}}


def _cast_columns(df: DataFrame, table: Table) -> DataFrame:
    return df.withColumns(typed_columns(df, table, FULL_BLANKS))


def delete_members(
    tables: Mapping[str, DataFrame], star: StarSchema, requests_df: DataFrame
) -> dict[str, DataFrame]:
    """Delete the requested dimension members and cascade to the facts that reference them.

    Requests for nonexistent members are ignored. Members left without any facts are retained.
    """
    existing_keys_df = union_dimension_keys(
        {dimension.key: tables[dimension.name] for dimension in star.dimensions}
    )
    delete_keys_df = broadcast_if_small(
        existing_keys_df.join(
            unpivot_foreign_keys(requests_df, star.foreign_keys).distinct(),
            MEMBER_KEY_COLUMNS,
            "semi",
        )
    )
    filtered_tables = dict(tables)
    for dimension in star.dimensions:
        for name in (dimension.name, star.facts.name):
            filtered_tables[name] = filtered_tables[name].join(
                filter_by_key_column(delete_keys_df, dimension.key),
                dimension.key,
                "anti",
            )
    return {
        name: df.select(*tables[name].columns) for name, df in filtered_tables.items()
    }


def find_duplicate_members(
    tables: Mapping[str, DataFrame], star: StarSchema
) -> DataFrame:
    """Map members that are duplicates after normalization to their group's smallest key, ``kept_id``, in long format."""

    def normalize_members(dimension: Table) -> DataFrame:
        cells = F.array(
            *(
                _normalize_cell(field)
                for field in dimension.fields
                if field.kind is not FieldType.KEY
            )
        )
        return tables[dimension.name].select(
            *alias_columns(key=dimension.key, cells=cells)
        )

    members_df = union_with_label(
        {dimension.key: normalize_members(dimension) for dimension in star.dimensions},
        "key_column",
    )
    duplicate_groups_df = (
        members_df.groupBy("key_column", "cells")
        .agg(*alias_columns(kept_id="min(key)", size="count(*)"))
        .where("size > 1")
    )
    joined_df = salted_lookup(
        members_df,
        checkpointed(duplicate_groups_df),
        ["key_column", "cells"],
        "size",
        "key",
    )
    return broadcast_if_small(
        joined_df.where("key != kept_id").select(*MEMBER_KEY_COLUMNS, "kept_id")
    )


def _normalize_cell(field: Field) -> Column:
    cell = null_if_in(field.name, BLANK_CELLS)
    return (
        F.substring(cell, 1, len("YYYY-MM-DD"))
        if field.kind is FieldType.DATE
        else cell
    )


def merge_members(
    tables: Mapping[str, DataFrame], star: StarSchema, key_mapping_df: DataFrame
) -> dict[str, DataFrame]:
    """Drop the duplicate members in ``key_mapping_df`` and remap the facts' foreign keys to the retained members."""
    merged_dimensions = {}
    facts_df = tables[star.facts.name]
    for dimension in star.dimensions:
        key = dimension.key
        members_df = tables[dimension.name]
        dimension_mapping_df = filter_by_key_column(key_mapping_df, dimension.key)
        merged_dimensions[dimension.name] = members_df.join(
            dimension_mapping_df, key, "anti"
        ).select(*members_df.columns)
        facts_df = (
            facts_df.join(dimension_mapping_df, key, "left")
            .withColumn(key, F.coalesce("kept_id", key))
            .select(*facts_df.columns)
        )
    return {**merged_dimensions, star.facts.name: facts_df}


def count_moved_facts(
    facts_df: DataFrame, star: StarSchema, key_mapping_df: DataFrame
) -> DataFrame:
    """Add ``facts_moved`` to ``key_mapping_df``: the number of fact rows that reference each duplicate member."""
    references_df = unpivot_foreign_keys(facts_df, star.foreign_keys).join(
        key_mapping_df, MEMBER_KEY_COLUMNS
    )
    # Add one extra row per mapping and subtract it from the count, so members without facts stay in the result.
    return (
        references_df.unionByName(key_mapping_df)
        .groupBy(*key_mapping_df.columns)
        .agg((F.count("*") - 1).alias("facts_moved"))
    )


def denormalize(tables: Mapping[str, DataFrame], star: StarSchema) -> DataFrame:
    """Return typed facts with all dimension attributes and a count of ``unresolved`` foreign keys."""

    def prepare_dimension(dimension: Table) -> DataFrame:
        match_flag = F.lit(True).alias(f"_found_{dimension.key}")
        return _cast_columns(tables[dimension.name], dimension).select(
            *dimension.columns, match_flag
        )

    facts_df = _cast_columns(tables[star.facts.name], star.facts)
    flag_columns = [f"_found_{key}" for key in star.foreign_keys]
    wide_df = join_dimensions(
        facts_df,
        {dimension.key: prepare_dimension(dimension) for dimension in star.dimensions},
        star.facts.key,
    )
    return wide_df.withColumn(
        "unresolved",
        F.expr(" + ".join(f"int({flag} IS NULL)" for flag in flag_columns)),
    ).drop(*flag_columns)


def left_join_dates_to_facts(dates_df: DataFrame, facts_df: DataFrame) -> DataFrame:
    """Left join the date dimension to the facts. Dates without sales appear once, with NULL fact columns."""
    members_df = _cast_columns(dates_df, DATES).select(DATES.key, "last_sale_date")
    sales_df = _cast_columns(facts_df, FACTS).select(
        DATES.key, F.col("line_no").alias("fact_line_no"), FACTS.key, "last_sale_price"
    )
    return right_lookup_join(sales_df, members_df, [DATES.key])
