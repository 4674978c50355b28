"""Flatten records, fill defaults and parse sale dates. Cleaning uses only narrow transformations, so it needs no shuffle."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelstar.functions.dates import calendar_parts
from parcelstar.functions.json_values import canonical_json
from parcelstar.functions.nested import assessment_in, tax_paid_in
from parcelstar.functions.text import NOT_AVAILABLE, UNKNOWN, null_if_in
from parcelstar.model import TAX_YEARS
from parcelstar.operators.profiling import profile
from parcelstar.operators.stacking import union_with_label
from parcelstar.plans.records import owner_name, sale_time
from parcelstar.schemas import RECORD_FIELDS

# Fill values for NULLs, by column. Owner names, coordinates and tax amounts have no default.
DEFAULTS = {
    "bedrooms": 0,
    "bathrooms": 0,
    "square_footage": 0,
    "lot_size": 0,
    "year_built": 0,
    "last_sale_price": 0,
    "owner_occupied": 0,
    "address_line2": UNKNOWN,
    "assessor_id": UNKNOWN,
    "property_type": UNKNOWN,
    "zoning": UNKNOWN,
    "county": NOT_AVAILABLE,
    "legal_description": NOT_AVAILABLE,
    "subdivision": NOT_AVAILABLE,
    "features": "None",
}

RAW_COLUMNS = [field.column for field in RECORD_FIELDS]

# The corresponding column names after cleaning, excluding the tax amounts.
CLEAN_COLUMNS = [
    {"last_sale_date": "sale_time", "owner": "owner_name"}.get(name, name)
    for name in RAW_COLUMNS
    if name not in ("tax_assessment", "property_taxes")
]


def flatten(records: DataFrame, tax_years: Sequence[int] = TAX_YEARS) -> DataFrame:
    """Flatten nested fields into canonical features JSON, the first owner's name and yearly assessment and tax columns."""
    columns = {"features": canonical_json("features"), "owner_name": owner_name()}
    for year in tax_years:
        columns[f"tax_assessment_{year}"] = assessment_in(year)
        columns[f"property_taxes_{year}"] = tax_paid_in(year)
    return records.withColumns(columns).drop(
        "tax_assessment", "property_taxes", "owner"
    )


def fill_defaults(
    flattened: DataFrame, defaults: Mapping[str, int | str] = DEFAULTS
) -> DataFrame:
    """Fill only NULL values with each column's default. Defaults for absent columns are ignored."""
    return flattened.fillna(
        {name: value for name, value in defaults.items() if name in flattened.columns}
    )


def clean(records: DataFrame, keep_undated: bool = False) -> DataFrame:
    """Flatten records, cast the occupancy flag to 1.0 or 0.0, replace the date string with ``sale_time`` and fill defaults."""
    typed = flatten(records).withColumns(
        {
            "last_sale_date": sale_time(),
            "owner_occupied": F.col("owner_occupied").cast("double"),
        }
    )
    cleaned = fill_defaults(typed.withColumnRenamed("last_sale_date", "sale_time"))
    return cleaned if keep_undated else cleaned.where("sale_time IS NOT NULL")


def explain_sale_dates(records: DataFrame) -> DataFrame:
    """Return each record's sale timestamp, date parts and ``date_status`` ('ok', 'missing' or 'unparsable')."""
    status = (
        F.when(null_if_in("last_sale_date", (NOT_AVAILABLE,)).isNull(), "missing")
        .when(F.col("sale_time").isNull(), "unparsable")
        .otherwise("ok")
    )
    parsed = records.select("record_no", "last_sale_date", sale_time())
    return parsed.select(
        "record_no", status.alias("date_status"), "sale_time"
    ).withColumns(calendar_parts("sale_time"))


def profile_cleaning(records: DataFrame) -> DataFrame:
    """Return row and non-NULL counts for every column at the 'raw' and 'clean' stages."""
    profiles = {
        "raw": profile(records.select(*RAW_COLUMNS)),
        "clean": profile(clean(records).select(*CLEAN_COLUMNS)),
    }
    return union_with_label(profiles, "stage")
