"""Base views and column expressions over the fetched records, shared by most jobs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcelstar.functions.dates import parse_iso_timestamp, utc_year
from parcelstar.functions.nested import first_owner_name
from parcelstar.functions.text import NOT_AVAILABLE, UNKNOWN
from parcelstar.operators.ranking import last_row_per_group

# Sort keys that determine the latest record. Late-arriving records keep their original fetch time.
FETCH_ORDER = ("fetched_at", "record_no")

# Prices below this are nominal (e.g. transfers within a family) and do not reflect market value.
MIN_MARKET_PRICE = 1000

# Floor areas and years outside these ranges are treated as data entry errors.
PLAUSIBLE_SQUARE_FEET = (200, 20_000)
PLAUSIBLE_YEARS_BUILT = (1800, 2025)


def sale_time() -> Column:
    """Return the timestamp of the last sale, or NULL if the date is missing or invalid."""
    return parse_iso_timestamp("last_sale_date").alias("sale_time")


def owner_name() -> Column:
    """Return the name of the first owner listed on the title."""
    return first_owner_name().alias("owner_name")


def county_or_default() -> Column:
    """Return the county, filling NULL with the same default as the location dimension."""
    return F.coalesce("county", F.lit(NOT_AVAILABLE)).alias("county")


def type_or_default() -> Column:
    """Return the property type, filling NULL with the same default as the features dimension."""
    return F.coalesce("property_type", F.lit(UNKNOWN)).alias("property_type")


def filter_dated_records(records: DataFrame) -> DataFrame:
    """Keep records with a valid sale date and add the parsed ``sale_time``."""
    return records.select("*", sale_time()).where("sale_time IS NOT NULL")


def filter_identified_records(records: DataFrame) -> DataFrame:
    """Keep records whose ``property_id`` is neither NULL nor empty."""
    return records.where("property_id != ''")


def get_current_records(records: DataFrame, *columns: Column | str) -> DataFrame:
    """Return ``property_id``, ``record_no`` and ``columns`` from each property's most recently fetched record."""
    projected = filter_identified_records(records).select(
        "property_id", *FETCH_ORDER, *columns
    )
    return last_row_per_group(projected, ["property_id"], FETCH_ORDER).drop(
        "fetched_at"
    )


def get_current_sales(records: DataFrame, *columns: Column | str) -> DataFrame:
    """Return current records with a valid sale date, adding ``sale_time`` and ``sale_year``."""
    sales = get_current_records(records, sale_time(), *columns).where(
        "sale_time IS NOT NULL"
    )
    return sales.withColumn("sale_year", utc_year("sale_time"))


def get_market_sales(records: DataFrame, *columns: Column | str) -> DataFrame:
    """Return current sales priced at or above ``MIN_MARKET_PRICE``, including ``last_sale_price``."""
    return get_current_sales(records, "last_sale_price", *columns).where(
        f"last_sale_price >= {MIN_MARKET_PRICE}"
    )


def last_non_null(value: Column) -> Column:
    """Return an aggregate expression for the last non-NULL value in fetch order."""
    return F.max_by(value, F.when(value.isNotNull(), F.struct(*FETCH_ORDER)))
