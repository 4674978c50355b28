"""Query entry points for cleaning records and building star schemas. All writes go to the shared scratch directory."""

from __future__ import annotations

from itertools import zip_longest

from pyspark.sql import DataFrame, SparkSession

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
    TAX_COLUMNS,
    Dimension,
    StarSchema,
)
from parcelstar.operators.stacking import union_with_label
from parcelstar.plans.transform import cleaning, stars
from parcelstar.scratch import removing_scratch_tables
from parcelstar.sources.store import TableStore
from parcelstar.sources.tables import read_records, ensure_min_partitions


def _dimension(records: DataFrame, dimension: Dimension) -> DataFrame:
    store = TableStore.in_scratch(records.sparkSession, "dimension")
    stars.store_dimension(cleaning.clean(records), dimension, store)
    return store.read(dimension.name)


def _star(
    spark: SparkSession, data_dir: str, star: StarSchema, keep_undated: bool = False
) -> dict[str, DataFrame]:
    cleaned = cleaning.clean(
        ensure_min_partitions(read_records(spark, data_dir)), keep_undated
    )
    return stars.build_star(stars.materialize_star_inputs(cleaned, star), star)


def flatten_nested_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each record's tax amounts, first owner and features as flat columns."""
    flattened = cleaning.flatten(ensure_min_partitions(read_records(spark, data_dir)))
    return flattened.select("record_no", *TAX_COLUMNS, "owner_name", "features")


def sale_date_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each record's sale timestamp and date parts, or the reason it has no valid date."""
    return cleaning.explain_sale_dates(read_records(spark, data_dir))


def clean_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleaned, flattened records with valid sale dates that feed the full star schema."""
    return cleaning.clean(ensure_min_partitions(read_records(spark, data_dir))).select(
        "record_no", *cleaning.CLEAN_COLUMNS
    )


def profile_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return row and non-NULL counts for every column, before and after cleaning."""
    return cleaning.profile_cleaning(read_records(spark, data_dir))


def dim_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the features dimension from features JSON, property type and zoning."""
    return _dimension(ensure_min_partitions(read_records(spark, data_dir)), FEATURES)


def dim_legal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the legal dimension from legal descriptions and subdivisions."""
    return _dimension(read_records(spark, data_dir), LEGAL)


def dim_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the location dimension from street addresses."""
    return _dimension(read_records(spark, data_dir), LOCATIONS)


def dim_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the date dimension from observed sale timestamps and their date parts."""
    return _dimension(read_records(spark, data_dir), DATES)


def dim_owner(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the owner dimension from the first listed owner and the occupancy flag."""
    return _dimension(read_records(spark, data_dir), OWNERS)


def full_star_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fact table of the five-dimension star schema, before load validation."""
    return _star(spark, data_dir, FULL_STAR)[FULL_STAR.facts.name]


def compact_star_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fact table of the three-dimension star schema, including undated records, before load validation."""
    return _star(spark, data_dir, COMPACT_STAR, keep_undated=True)[
        COMPACT_STAR.facts.name
    ]


def backfill_daily_stars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill one star schema per snapshot and return the stored fact rows for all dates."""
    store = TableStore.in_scratch(spark, "daily-stars")
    stars.backfill(ensure_min_partitions(read_records(spark, data_dir)), store)
    return store.read(FACTS.name).select(
        "record_no", "snapshot_date", *FULL_STAR.foreign_keys, "last_sale_price"
    )
