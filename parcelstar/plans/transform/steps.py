"""Individual transform steps that run standalone on a data folder, for tracing a value's lineage in the star schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from parcelstar.functions.dates import calendar_parts
from parcelstar.functions.json_values import canonical_json
from parcelstar.functions.nested import assessment_in, tax_paid_in
from parcelstar.functions.text import NOT_AVAILABLE, null_if_in
from parcelstar.model import DATES, LOCATIONS, OWNERS, TAX_YEARS
from parcelstar.operators.dimensions import (
    attach_surrogate_key,
    build_dimension,
    distinct_members,
)
from parcelstar.operators.joins import right_lookup_join
from parcelstar.plans.records import (
    filter_dated_records,
    filter_identified_records,
    owner_name,
    sale_time,
)
from parcelstar.plans.transform import cleaning, stars
from parcelstar.sources.tables import read_records


def record_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw measure columns that pass through from the records to the fact table."""
    measures = [
        "bedrooms",
        "square_footage",
        "bathrooms",
        "lot_size",
        "last_sale_price",
        "longitude",
        "latitude",
    ]
    return read_records(spark, data_dir).select("record_no", *measures)


def filled_defaults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the columns that have a default, with missing values filled, for every record."""
    return cleaning.clean(read_records(spark, data_dir), keep_undated=True).select(
        "record_no", *cleaning.DEFAULTS
    )


def records_kept_as_dated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the records that have a valid sale date."""
    return filter_dated_records(read_records(spark, data_dir)).select(
        "record_no", "property_id", "sale_time"
    )


def sale_dates_without_placeholder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every sale date text, with NULL for 'Not available'."""
    sale_date = null_if_in("last_sale_date", (NOT_AVAILABLE,))
    return read_records(spark, data_dir).select(
        "record_no", sale_date.alias("last_sale_date")
    )


def yearly_assessments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each record's assessed value, with one column per tax year."""
    amounts = [
        assessment_in(year).alias(f"tax_assessment_{year}") for year in TAX_YEARS
    ]
    return read_records(spark, data_dir).select("record_no", *amounts)


def yearly_taxes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each record's tax paid, with one column per tax year."""
    amounts = [tax_paid_in(year).alias(f"property_taxes_{year}") for year in TAX_YEARS]
    return read_records(spark, data_dir).select("record_no", *amounts)


def first_owner_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the name of each record's first listed owner."""
    return read_records(spark, data_dir).select("record_no", owner_name())


def canonical_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each record's features as a canonical JSON string."""
    return read_records(spark, data_dir).select(
        "record_no", canonical_json("features").alias("features")
    )


def hashed_record_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an integer id for each record, hashed from the source's string id."""
    return stars.with_hashed_id(
        read_records(spark, data_dir).select("record_no", "property_id")
    )


def parsed_sale_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sale date string with its parsed timestamp."""
    return read_records(spark, data_dir).select(
        "record_no", "last_sale_date", sale_time()
    )


def _calendar_part(spark: SparkSession, data_dir: str, part: str) -> DataFrame:
    return read_records(spark, data_dir).select(
        "record_no", calendar_parts(sale_time())[part].alias(part)
    )


def sale_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each record's UTC sale year."""
    return _calendar_part(spark, data_dir, "sale_year")


def sale_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each record's UTC sale month, 1 to 12."""
    return _calendar_part(spark, data_dir, "sale_month")


def sale_month_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full English name of each record's UTC sale month."""
    return _calendar_part(spark, data_dir, "month_name")


def sale_quarters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each record's UTC sale quarter, 1 to 4."""
    return _calendar_part(spark, data_dir, "sale_quarter")


def distinct_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct location members before surrogate keys are assigned."""
    return distinct_members(
        cleaning.clean(read_records(spark, data_dir)), LOCATIONS.identity
    )


def property_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign consecutive surrogate keys to properties in order of first appearance."""
    return build_dimension(
        filter_identified_records(read_records(spark, data_dir)),
        ["property_id"],
        "property_key",
    )


def records_with_owner_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each dated record with its owner surrogate key, including records with a NULL owner name."""
    cleaned_df = cleaning.clean(read_records(spark, data_dir)).select(
        "record_no", *OWNERS.identity
    )
    return attach_surrogate_key(
        cleaned_df,
        stars.build_dimension_members(cleaned_df, OWNERS),
        OWNERS.identity,
        OWNERS.key,
    )


def date_members_with_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join all date members, including the NULL date, to the records with a positive sale price."""
    records = read_records(spark, data_dir).select(
        "record_no", "last_sale_price", sale_time()
    )
    members_df = stars.build_dimension_members(records, DATES).select(
        "sale_time", DATES.key
    )
    return right_lookup_join(
        records.where("last_sale_price > 0"), members_df, DATES.identity
    )
