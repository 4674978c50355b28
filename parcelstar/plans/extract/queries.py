"""Entry points that run the extract jobs on the tables in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelstar.functions.columns import alias_columns
from parcelstar.functions.json_values import scalar_at
from parcelstar.operators.stacking import union_with_label
from parcelstar.plans.extract import audits
from parcelstar.plans.transform.cleaning import flatten
from parcelstar.sources.store import TableStore
from parcelstar.sources.tables import (
    read_records,
    read_responses,
    ensure_min_partitions,
)


def extract_run_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report for each day whether the extract ran, what failed and how many records it received."""
    return audits.summarize_daily_runs(read_responses(spark, data_dir))


def snapshot_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return data quality counts for detecting a bad snapshot before it overwrites the star schema."""
    return audits.audit_snapshot_quality(read_records(spark, data_dir))
