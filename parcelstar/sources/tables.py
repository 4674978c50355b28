"""Readers for the input tables in a data directory. Each is a Parquet file or directory named ``<name>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from parcelstar.model import (
    DATES,
    FACTS,
    FEATURES,
    FULL_STAR,
    LEGAL,
    LOCATIONS,
    OWNERS,
    Table,
)
from parcelstar.schemas import (
    CSV_FILE_SCHEMA,
    DELETE_REQUEST_SCHEMA,
    RECORD_SCHEMA,
    RESPONSE_SCHEMA,
    staged_schema,
)
from parcelstar.session import configure

# Maps each table in the full star schema to its staging table.
STAGED_NAMES = {
    OWNERS.name: "staged_owners",
    LEGAL.name: "staged_legal",
    FEATURES.name: "staged_features",
    LOCATIONS.name: "staged_locations",
    DATES.name: "staged_dates",
    FACTS.name: "staged_facts",
}


def _read_table(
    spark: SparkSession, data_dir: str, name: str, schema: str
) -> DataFrame:
    return configure(spark).read.schema(schema).parquet(f"{data_dir}/{name}.parquet")


def ensure_min_partitions(df: DataFrame) -> DataFrame:
    """Repartition a DataFrame that has too few partitions, so that expensive per-row work uses all cores.

    Large tables already have enough partitions and are not shuffled.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df
        if 2 * df.rdd.getNumPartitions() > parallelism
        else df.repartition(parallelism, df.columns[0])
    )


def read_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw, nested property records for all snapshots."""
    return _read_table(spark, data_dir, "property_records", RECORD_SCHEMA)


def read_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the log of raw property API responses, which may contain duplicates."""
    return _read_table(spark, data_dir, "api_responses", RESPONSE_SCHEMA)


def read_delete_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the delete requests for dimension members."""
    return _read_table(spark, data_dir, "delete_requests", DELETE_REQUEST_SCHEMA)


def read_compact_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the compact star schema export, with one row per CSV file."""
    return _read_table(spark, data_dir, "compact_csv_files", CSV_FILE_SCHEMA)


def read_staged(spark: SparkSession, data_dir: str, table: Table) -> DataFrame:
    """Read the staged rows for one table in the full star schema."""
    return _read_table(spark, data_dir, STAGED_NAMES[table.name], staged_schema(table))


def read_staged_star(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """Read all six staging tables, keyed by warehouse table name."""
    return {
        table.name: read_staged(spark, data_dir, table) for table in FULL_STAR.tables
    }
