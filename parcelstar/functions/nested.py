"""Extract columns from a record's nested fields: year-keyed tax maps, owner names and features."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from parcelstar.functions.json_values import parse_json


def amount_in_year(amounts: Column | str, field: str, year: int) -> Column:
    """Return the amount for the exact key ``year``, or NULL if the map, entry or field is missing."""
    return F.try_element_at(amounts, F.lit(str(year)))[field]


def assessment_in(year: int) -> Column:
    """Return a record's assessed value for the given tax year."""
    return amount_in_year("tax_assessment", "value", year)


def tax_paid_in(year: int) -> Column:
    """Return a record's property tax for the given tax year."""
    return amount_in_year("property_taxes", "total", year)


def yearly_amounts(amounts: Column | str, field: str) -> Column:
    """Return ``(tax_year, amount)`` structs for map entries with a four-digit key and a non-NULL amount. Never NULL."""
    valid_entries = F.filter(
        F.map_entries(amounts),
        lambda entry: entry["key"].rlike(r"\A\d{4}\z")
        & entry["value"][field].isNotNull(),
    )
    pairs = F.transform(
        valid_entries,
        lambda entry: F.struct(
            entry["key"].cast("int").alias("tax_year"),
            entry["value"][field].alias("amount"),
        ),
    )
    return F.coalesce(pairs, F.array())


def first_owner_name() -> Column:
    """Return a record's first owner name unchanged, or NULL if there is none."""
    return F.get("owner.names", 0)


def feature_entries(features_json: Column | str) -> Column:
    """Extract top-level boolean and string features as ``(feature, feature_value, is_flag)`` structs.

    Returns NULL unless the input is a valid JSON object.
    """
    entries = F.map_entries(parse_json(features_json, "map<string,variant>"))
    return F.transform(
        F.filter(
            entries,
            lambda entry: F.schema_of_variant(entry["value"]).isin("BOOLEAN", "STRING"),
        ),
        lambda entry: F.struct(
            entry["key"].alias("feature"),
            entry["value"].cast("string").alias("feature_value"),
            (F.schema_of_variant(entry["value"]) == "BOOLEAN").alias("is_flag"),
        ),
    )
