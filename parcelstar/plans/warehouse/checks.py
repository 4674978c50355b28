"""Data quality checks to run on an export before loading. ``tables`` maps each table name to its input rows."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcelstar.functions.cells import needs_validation
from parcelstar.functions.columns import alias_columns
from parcelstar.functions.csv_text import csv_cell_count, csv_cells, split_csv_rows
from parcelstar.model import FieldType, StarSchema, Table
from parcelstar.operators.constraints import (
    MEMBER_KEY_COLUMNS,
    unpivot_foreign_keys,
    find_invalid_cells,
    find_orphan_keys,
    find_primary_key_violations,
)
from parcelstar.operators.joins import broadcast_if_small, lookup_join
from parcelstar.operators.stacking import union_with_label

# The header row of each table in a CSV export of the compact star.
COMPACT_HEADERS = {
    "features_dim": ("features", "propertyType", "zoning", "feature_id"),
    "location_dim": (
        "county",
        "zipCode",
        "formattedAddress",
        "state",
        "city",
        "location_id",
    ),
    "date_dim": ("lastSaleDate", "year", "month", "monthName", "quarter", "date_id"),
    "fact_table": (
        "id",
        "date_id",
        "feature_id",
        "location_id",
        "bedrooms",
        "squareFootage",
        "bathrooms",
        "lotSize",
        "lastSalePrice",
        "lastSaleDate",
        "longitude",
        "latitude",
    ),
}


def primary_key_faults(tables: Mapping[str, DataFrame], star: StarSchema) -> DataFrame:
    """Return NULL and duplicate primary keys, with the number of distinct attribute combinations as ``variants``.

    The violating keys are found first, so only their rows' contents are compared.
    """

    def select_key_and_content(table: Table) -> DataFrame:
        content_expr = (
            f"array({', '.join(f'string({name})' for name in table.attributes)})"
        )
        return tables[table.name].select(
            "line_no", *alias_columns(row_key=table.key, content=content_expr)
        )

    all_rows_df = union_with_label(
        {table.name: select_key_and_content(table) for table in star.tables},
        "table_name",
    )
    violations_df = broadcast_if_small(
        find_primary_key_violations(all_rows_df, "row_key", within=["table_name"])
    )
    invalid_rows_df = lookup_join(
        all_rows_df, violations_df, ["table_name", "row_key"], "inner"
    )
    return invalid_rows_df.groupBy(*violations_df.columns).agg(
        F.count_distinct("content").alias("variants")
    )


def find_foreign_key_violations(
    tables: Mapping[str, DataFrame], star: StarSchema
) -> DataFrame:
    """Return one row per fact row and foreign key whose value is missing from the referenced dimension."""
    dimensions = {
        dimension.key: tables[dimension.name] for dimension in star.dimensions
    }
    facts_df = tables[star.facts.name]
    id_columns = ["line_no", star.facts.key]
    orphans_df = unpivot_foreign_keys(facts_df, star.foreign_keys, id_columns).join(
        find_orphan_keys(facts_df, dimensions), MEMBER_KEY_COLUMNS
    )
    return orphans_df.select(
        *id_columns, "key_column", F.col("key").alias("missing_key")
    )


def cell_faults(tables: Mapping[str, DataFrame], star: StarSchema) -> DataFrame:
    """Return one row per cell that is invalid for its warehouse column."""
    tables_to_validate = [
        table
        for table in star.tables
        if any(
            needs_validation(field) and field.kind is not FieldType.KEY
            for field in table.fields
        )
    ]
    return union_with_label(
        {
            table.name: find_invalid_cells(tables[table.name], table)
            for table in tables_to_validate
        },
        "table_name",
    )


def audit_csv_files(
    files_df: DataFrame, headers: Mapping[str, Sequence[str]] = COMPACT_HEADERS
) -> DataFrame:
    """Validate the header and count the short, long and multiline rows of each file with a known target table."""
    expected_headers = F.create_map(
        *(
            F.lit(item)
            for target, header in headers.items()
            for item in (target, list(header))
        )
    )
    known_files_df = files_df.where(F.col("target_table").isin(*headers))
    split_df = known_files_df.withColumns(
        {
            "proper": F.try_element_at(expected_headers, F.col("target_table")),
            "rows": split_csv_rows("content"),
        }
    )
    data_df = split_df.withColumn("data", F.filter("rows", lambda _, index: index > 0))
    cell_count_diffs = F.transform(
        "data", lambda row: csv_cell_count(row) - F.array_size("proper")
    )
    return data_df.withColumn("surplus", cell_count_diffs).select(
        "file_id",
        "target_table",
        *alias_columns(
            header_ok=csv_cells(F.get("rows", 0)).eqNullSafe(F.col("proper")),
            data_rows=_array_size_as_bigint(F.col("data")),
            short_rows=_array_size_as_bigint(
                F.filter("surplus", lambda diff: diff < 0)
            ),
            long_rows=_array_size_as_bigint(F.filter("surplus", lambda diff: diff > 0)),
            multiline_rows=_array_size_as_bigint(
                F.filter("data", lambda row: row.contains("\n"))
            ),
        ),
    )


def _array_size_as_bigint(array_column: Column) -> Column:
    return F.array_size(array_column).cast("bigint")
