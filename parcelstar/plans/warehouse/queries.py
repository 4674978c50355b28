"""Warehouse jobs that run on the tables in a data folder. Any output is written to the shared scratch folder."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelstar.concurrency import map_concurrently
from parcelstar.functions.columns import alias_columns
from parcelstar.model import (
    COMPACT_STAR,
    DATES,
    FACTS,
    FEATURES,
    FULL_STAR,
    LEGAL,
    LOCATIONS,
    OWNERS,
    Table,
)
from parcelstar.operators.stacking import union_with_label
from parcelstar.plans.transform.stars import with_dimension_attributes
from parcelstar.plans.warehouse import checks, maintenance
from parcelstar.plans.warehouse.consolidation import FACT_LINEAGE_COLUMNS, consolidate
from parcelstar.plans.warehouse.resumable import get_committed_runs, load_or_resume
from parcelstar.plans.warehouse.screening import STAGED_RULES
from parcelstar.scratch import checkpointed, removing_scratch_tables, new_temporary_path
from parcelstar.sources.json_files import read_record_lines, write_record_lines
from parcelstar.sources.store import TableStore
from parcelstar.sources.tables import (
    STAGED_NAMES,
    read_compact_files,
    read_delete_requests,
    read_records,
    read_responses,
    read_staged,
    read_staged_star,
    ensure_min_partitions,
)

_DESCRIPTIVE_ATTRIBUTES = [
    *OWNERS.attributes,
    *FEATURES.attributes,
    *LOCATIONS.attributes,
    *LEGAL.attributes,
]


def union_staged_reports(build_report: Callable[[Table], DataFrame]) -> DataFrame:
    """Union the reports for all tables of the full star, labeling each with its staged ``table_name``."""
    return union_with_label(
        {STAGED_NAMES[table.name]: build_report(table) for table in FULL_STAR.tables},
        "table_name",
    )


def _read_lines_for_parsing(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    tables = read_staged_star(spark, data_dir)
    return {**tables, FACTS.name: ensure_min_partitions(tables[FACTS.name])}


def _round_trip_records_via_json(spark: SparkSession, data_dir: str) -> DataFrame:
    path = new_temporary_path(spark, "records")
    write_record_lines(
        ensure_min_partitions(read_records(spark, data_dir)), path, compressed=True
    )
    return read_record_lines(spark, path)


def check_primary_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the NULL and duplicate primary keys in the staged tables."""
    violations_df = checks.primary_key_faults(
        read_staged_star(spark, data_dir), FULL_STAR
    )
    return violations_df.replace(STAGED_NAMES, subset="table_name")


def check_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the staged facts that reference missing dimension members."""
    return checks.find_foreign_key_violations(
        read_staged_star(spark, data_dir), FULL_STAR
    )


def check_cell_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the staged cells that are invalid for their warehouse columns."""
    return checks.cell_faults(
        _read_lines_for_parsing(spark, data_dir), FULL_STAR
    ).replace(STAGED_NAMES, subset="table_name")


def csv_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit the header and row structure of each CSV file in the compact export."""
    return checks.audit_csv_files(
        ensure_min_partitions(read_compact_files(spark, data_dir))
    )


def cascade_delete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the staged star without the requested members and their facts; return the remaining keys."""
    tables = maintenance.deduplicate_by_primary_key(
        read_staged_star(spark, data_dir), FULL_STAR.tables
    )
    requests_df = read_delete_requests(spark, data_dir)
    store = TableStore.in_scratch(spark, "after-deletes")
    store.commit(
        store.write_all(maintenance.delete_members(tables, FULL_STAR, requests_df))
    )
    return union_staged_reports(
        lambda table: store.read(table.name).select(
            F.col(table.key).alias("row_key"), "line_no"
        )
    )


def merge_lookalike_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the staged star with dimensions deduplicated on normalized attributes; return the removed members."""
    tables = maintenance.deduplicate_by_primary_key(
        read_staged_star(spark, data_dir), FULL_STAR.dimensions
    )
    key_mapping_df = maintenance.find_duplicate_members(tables, FULL_STAR)
    store = TableStore.in_scratch(spark, "merged-star")
    store.commit(
        store.write_all(maintenance.merge_members(tables, FULL_STAR, key_mapping_df))
    )
    report_df = maintenance.count_moved_facts(
        tables[FACTS.name], FULL_STAR, key_mapping_df
    )
    table_names = {
        dimension.key: STAGED_NAMES[dimension.name]
        for dimension in FULL_STAR.dimensions
    }
    return report_df.replace(table_names, subset="key_column").toDF(
        "table_name", "member_id", "kept_id", "facts_moved"
    )


def denormalize_star(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the staged star as one wide, typed table for dashboard tools, and read it back."""
    measures = ["bedrooms", "square_footage", "last_sale_price"]
    tables = maintenance.deduplicate_by_primary_key(
        read_staged_star(spark, data_dir), FULL_STAR.tables
    )
    wide_df = maintenance.denormalize(tables, FULL_STAR)
    dashboard_df = wide_df.select(
        FACTS.key, *measures, *DATES.attributes, *_DESCRIPTIVE_ATTRIBUTES, "unresolved"
    )
    return TableStore.in_scratch(spark, "dashboard").publish("wide_facts", dashboard_df)


def date_members_with_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each staged date with its facts, including dates without sales."""
    dates_df = maintenance.deduplicate_by_primary_key(
        {DATES.name: read_staged(spark, data_dir, DATES)}, [DATES]
    )[DATES.name]
    return maintenance.left_join_dates_to_facts(
        dates_df, read_staged(spark, data_dir, FACTS)
    )
