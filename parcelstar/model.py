"""Declarative definitions of the two star schemas, used to build, validate, export and load the tables."""

from __future__ import annotations

from dataclasses import dataclass
from enum import Enum

TAX_YEARS = (2021, 2022, 2023)


class FieldType(Enum):
    """The logical type of a warehouse column. Each value is the corresponding Spark SQL type."""

    TEXT = "string"
    NUMBER = "double"
    WHOLE = "int"
    KEY = "bigint"
    DATE = "date"


@dataclass(frozen=True)
class Field:
    """A warehouse column. ``max_length`` is measured in code points."""

    name: str
    kind: FieldType = FieldType.TEXT
    max_length: int | None = None


@dataclass(frozen=True)
class Table:
    """A warehouse table with its primary key. Fields are listed in CSV column order."""

    name: str
    key: str
    fields: tuple[Field, ...]

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def csv_name(self) -> str:
        """The file name of the table's CSV export."""
        return "property_fact.csv"

    @property
    def attributes(self) -> list[str]:
        """All columns except the primary key."""
        return [name for name in self.columns if name != self.key]


@dataclass(frozen=True)
class Dimension(Table):
    """A dimension table referenced by surrogate key. ``identity`` lists the cleaned columns of its natural key."""

    label: str
    identity: tuple[str, ...]

    @property
    def csv_name(self) -> str:
        return f"{self.name.removesuffix('_dim')}_dimension.csv"


@dataclass(frozen=True)
class StarSchema:
    """A fact table and its dimensions."""

    dimensions: tuple[Dimension, ...]
    facts: Table

    @property
    def tables(self) -> tuple[Table, ...]:
        """All tables in load order: dimensions first, then the fact table."""
        return (*self.dimensions, self.facts)

    @property
    def foreign_keys(self) -> list[str]:
        """The fact table's foreign keys, in column order."""
        keys = {dimension.key for dimension in self.dimensions}
        return [name for name in self.facts.columns if name in keys]

    def with_only(self, *dimensions: Dimension) -> StarSchema:
        """Return a star schema restricted to ``dimensions``, for queries that don't need the others."""
        dropped_keys = {
            dimension.key
            for dimension in self.dimensions
            if dimension not in dimensions
        }
        fields = tuple(
            field for field in self.facts.fields if field.name not in dropped_keys
        )
        return StarSchema(dimensions, Table(self.facts.name, self.facts.key, fields))


def _make_fields(field_type: FieldType, *names: str) -> tuple[Field, ...]:
    return tuple(Field(name, field_type) for name in names)


def _dimension(
    label: str, name: str, key: str, *fields: Field, identity: tuple[str, ...] = ()
) -> Dimension:
    identity = identity or tuple(field.name for field in fields)
    return Dimension(name, key, (*fields, Field(key, FieldType.KEY)), label, identity)


def _make_features_dimension(key: str) -> Dimension:
    return _dimension(
        "features",
        "features_dim",
        key,
        *_make_fields(FieldType.TEXT, "features", "property_type", "zoning"),
    )


def _make_location_dimension(address_length: int | None) -> Dimension:
    return _dimension(
        "location",
        "location_dim",
        "location_id",
        Field("county", max_length=300),
        Field("zip_code"),
        Field("formatted_address", max_length=address_length),
        Field("state", max_length=200),
        Field("city", max_length=200),
    )


OWNERS = _dimension(
    "owner",
    "owners_dim",
    "owner_id",
    Field("owner_name"),
    Field("owner_occupied", FieldType.NUMBER),
)
LEGAL = _dimension(
    "legal", "legal_dim", "legal_id", Field("legal_description"), Field("subdivision")
)
FEATURES = _make_features_dimension("features_id")
LOCATIONS = _make_location_dimension(address_length=None)
DATES = _dimension(
    "date",
    "date_dim",
    "date_id",
    Field("last_sale_date", FieldType.DATE),
    Field("sale_year", FieldType.WHOLE),
    Field("sale_month", FieldType.WHOLE),
    Field("month_name"),
    Field("sale_quarter", FieldType.WHOLE),
    identity=("sale_time",),
)

TAX_COLUMNS = tuple(
    f"{measure}_{year}"
    for year in TAX_YEARS
    for measure in ("tax_assessment", "property_taxes")
)

FACTS = Table(
    "fact_table",
    "fact_id",
    (
        *_make_fields(
            FieldType.KEY,
            "fact_id",
            "date_id",
            "owner_id",
            "features_id",
            "location_id",
            "legal_id",
        ),
        *_make_fields(FieldType.NUMBER, "bedrooms", "square_footage", *TAX_COLUMNS),
        *_make_fields(
            FieldType.NUMBER,
            "bathrooms",
            "lot_size",
            "last_sale_price",
            "longitude",
            "latitude",
        ),
    ),
)

FULL_STAR = StarSchema((OWNERS, LEGAL, FEATURES, LOCATIONS, DATES), FACTS)

COMPACT_STAR = StarSchema(
    (
        _make_features_dimension("feature_id"),
        _make_location_dimension(address_length=300),
        DATES,
    ),
    Table(
        "fact_table",
        "fact_id",
        (
            *_make_fields(
                FieldType.KEY, "fact_id", "date_id", "feature_id", "location_id"
            ),
            *_make_fields(
                FieldType.NUMBER,
                "bedrooms",
                "square_footage",
                "bathrooms",
                "lot_size",
                "last_sale_price",
            ),
            Field("last_sale_date", FieldType.DATE),
            *_make_fields(FieldType.NUMBER, "longitude", "latitude"),
        ),
    ),
)
