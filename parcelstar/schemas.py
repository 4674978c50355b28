"""Explicit input schemas. No job relies on schema inference."""

from __future__ import annotations

from typing import NamedTuple

from parcelstar.model import FieldType, Table


class RecordField(NamedTuple):
    """A field of a property record: its column name, its name in the API's JSON and its Spark type."""

    column: str
    json_name: str
    data_type: str


RECORD_FIELDS = (
    RecordField("property_id", "id", "string"),
    RecordField("formatted_address", "formattedAddress", "string"),
    RecordField("address_line2", "addressLine2", "string"),
    RecordField("city", "city", "string"),
    RecordField("state", "state", "string"),
    RecordField("zip_code", "zipCode", "string"),
    RecordField("county", "county", "string"),
    RecordField("latitude", "latitude", "double"),
    RecordField("longitude", "longitude", "double"),
    RecordField("bedrooms", "bedrooms", "double"),
    RecordField("bathrooms", "bathrooms", "double"),
    RecordField("square_footage", "squareFootage", "double"),
    RecordField("lot_size", "lotSize", "double"),
    RecordField("year_built", "yearBuilt", "int"),
    RecordField("property_type", "propertyType", "string"),
    RecordField("zoning", "zoning", "string"),
    RecordField("assessor_id", "assessorID", "string"),
    RecordField("legal_description", "legalDescription", "string"),
    RecordField("subdivision", "subdivision", "string"),
    RecordField("last_sale_price", "lastSalePrice", "double"),
    RecordField("last_sale_date", "lastSaleDate", "string"),
    RecordField("owner_occupied", "ownerOccupied", "boolean"),
    RecordField("features", "features", "string"),
    RecordField("tax_assessment", "taxAssessment", "map<string,struct<value:double>>"),
    RecordField("property_taxes", "propertyTaxes", "map<string,struct<total:double>>"),
    RecordField("owner", "owner", "struct<names:array<string>>"),
)

RECORD_SCHEMA = (
    "record_no bigint, snapshot_date date, fetched_at timestamp, "
    + ", ".join(f"{field.column} {field.data_type}" for field in RECORD_FIELDS)
)

RESPONSE_SCHEMA = (
    "response_id bigint, snapshot_date date, fetched_at timestamp, record_limit int, "
    "status_code int, latency_ms int, body string"
)

DELETE_REQUEST_SCHEMA = (
    "request_id bigint, requested_at timestamp, "
    "date_id bigint, owner_id bigint, features_id bigint, location_id bigint, legal_id bigint"
)

CSV_FILE_SCHEMA = "file_id bigint, target_table string, content string"


def staged_schema(table: Table) -> str:
    """Return the DDL schema of a staged table: ``line_no``, bigint keys and strings for all other columns."""
    column_definitions = (
        f"{field.name} {'bigint' if field.kind is FieldType.KEY else 'string'}"
        for field in table.fields
    )
    return ", ".join(["line_no bigint", *column_definitions])
