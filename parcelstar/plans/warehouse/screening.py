"""Cast incoming rows to the target schema and validate them to decide which are loaded and which are quarantined."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcelstar.concurrency import run_concurrently
from parcelstar.functions.cells import (
    BLANK_CELLS,
    needs_validation,
    cell_validation_error,
    parse_cell,
)
from parcelstar.functions.dates import utc_date
from parcelstar.model import FieldType, Table
from parcelstar.operators.constraints import filter_by_key_column, find_orphan_keys
from parcelstar.operators.joins import broadcast_if_small


@dataclass(frozen=True)
class LoadRules:
    """Parsing and deduplication rules for incoming rows.

    ``blanks`` lists the values read as NULL for each field type. ``order`` names the columns that uniquely order a
    table's rows; the first row per key is loaded. Without an order, all rows that share a key are rejected. If
    ``bad_lines_hold_keys`` is set, later rows count as duplicates even when the first row is itself quarantined.
    """

    blanks: Mapping[FieldType, tuple[str, ...]]
    order: tuple[str, ...] = ()
    bad_lines_hold_keys: bool = True


# The full star reads placeholders as NULL in all columns. The compact star does so only for dates and preserves text.
FULL_BLANKS = dict.fromkeys(FieldType, BLANK_CELLS)
COMPACT_BLANKS = {
    **dict.fromkeys(FieldType, ("",)),
    FieldType.DATE: BLANK_CELLS,
    FieldType.TEXT: (),
}

# Rules for newly built stars, staged exports and CSV files.
FULL_RULES = LoadRules(FULL_BLANKS)
COMPACT_RULES = LoadRules(COMPACT_BLANKS)
STAGED_RULES = LoadRules(FULL_BLANKS, order=("line_no",))
FULL_CSV_RULES = LoadRules(FULL_BLANKS, order=("file_id", "line_no"))
COMPACT_CSV_RULES = LoadRules(
    COMPACT_BLANKS, order=("file_id", "line_no"), bad_lines_hold_keys=False
)


def typed_columns(
    df: DataFrame, table: Table, null_values: Mapping[FieldType, tuple[str, ...]]
) -> dict[str, Column]:
    """Return the table's typed columns: strings are parsed, timestamps become UTC dates and missing columns are NULL."""
    dtypes, columns = dict(df.dtypes), {}
    for field in table.fields:
        match dtypes.get(field.name):
            case None:
                columns[field.name] = F.lit(None).cast(field.kind.value)
            case "string":
                columns[field.name] = parse_cell(field, null_values[field.kind])
            case "timestamp":
                columns[field.name] = utc_date(field.name)
            case _:
                columns[field.name] = F.expr(
                    f"cast(`{field.name}` AS {field.kind.value})"
                )
    return columns


def validate_lines(
    df: DataFrame, table: Table, rules: LoadRules, dimensions: Mapping[str, DataFrame]
) -> DataFrame:
    """Cast the rows and add the first applicable rejection ``reason``, or NULL for valid rows.

    The reasons are 'cell_count' (the row is flagged ``ragged``), 'null_key', 'duplicate_key', 'bad_cell' and 'orphan'
    (a foreign key is missing from ``dimensions``, the loaded dimensions by key column). A rejected row keeps its
    original ``cells`` as JSON. Duplicate and orphan keys are detected on the key columns alone; as long as there are
    few enough to broadcast, the full rows are never shuffled.
    """
    typed_df = _cast_and_check_lines(df, table, rules)
    duplicate_keys_df, flagged_df = run_concurrently(
        df.sparkSession,
        lambda: _find_duplicate_keys(typed_df, table, rules),
        lambda: _mark_orphans(typed_df, dimensions),
    )
    is_duplicate = (
        _position(rules) > F.col("_first")
        if rules.order
        else F.col("_first").isNotNull()
    )
    reason = (
        F.when(F.col("_ragged"), "cell_count")
        .when(F.col(table.key).isNull(), "null_key")
        .when(is_duplicate, "duplicate_key")
        .when(F.col("_bad_cell"), "bad_cell")
        .when(F.col("_orphan"), "orphan")
    )
    cells_json = F.expr("if(reason IS NULL, NULL, to_json(_cells))")
    validated_df = (
        flagged_df.join(duplicate_keys_df, table.key, "left")
        .withColumn("reason", reason)
        .withColumn("cells", cells_json)
    )
    return validated_df.drop(
        "ragged", "_cells", "_ragged", "_bad_cell", "_first", "_orphan"
    )


def _cast_and_check_lines(df: DataFrame, table: Table, rules: LoadRules) -> DataFrame:
    """Replace raw cells with typed values and flag row-level validation errors."""
    dtypes = dict(df.dtypes)
    typed_values = {
        f"_typed_{name}": value
        for name, value in typed_columns(df, table, rules.blanks).items()
    }
    cell_errors = [
        cell_validation_error(
            field, rules.blanks[field.kind], value=f"_typed_{field.name}"
        )
        for field in table.fields
        if needs_validation(field) and dtypes.get(field.name) == "string"
    ]
    validation_columns = {
        "_cells": F.struct(
            *(name for name in dtypes if name not in (*rules.order, "ragged"))
        ),
        "_ragged": F.col("ragged") if "ragged" in dtypes else F.lit(False),
        "_bad_cell": (
            F.coalesce(*cell_errors).isNotNull() if cell_errors else F.lit(False)
        ),
    }
    typed_df = (
        df.withColumns(typed_values)
        .withColumns(validation_columns)
        .drop(*table.columns)
    )
    return typed_df.withColumnsRenamed(dict(zip(typed_values, table.columns)))


def _position(rules: LoadRules) -> Column:
    if not rules.order:
        return F.lit(0)
    return F.col(rules.order[0]) if len(rules.order) == 1 else F.struct(*rules.order)


def _find_duplicate_keys(
    typed_df: DataFrame, table: Table, rules: LoadRules
) -> DataFrame:
    """Return each duplicate primary key with the position of its first occurrence."""
    candidates_df = typed_df.where(f"`{table.key}` IS NOT NULL AND NOT _ragged")
    if not rules.bad_lines_hold_keys:
        candidates_df = candidates_df.where("NOT _bad_cell")
    key_counts_df = candidates_df.groupBy(table.key).agg(
        F.min(_position(rules)).alias("_first"), F.count("*").alias("_lines")
    )
    return broadcast_if_small(key_counts_df.where("_lines > 1").drop("_lines"))


def _mark_orphans(
    typed_df: DataFrame, dimensions: Mapping[str, DataFrame]
) -> DataFrame:
    if not dimensions:
        return typed_df.withColumn("_orphan", F.lit(False))
    orphan_keys_df = find_orphan_keys(typed_df, dimensions)
    flagged_df = typed_df
    flag_columns = {key: f"_dangling_{key}" for key in dimensions}
    for key, flag in flag_columns.items():
        flagged_df = flagged_df.join(
            filter_by_key_column(orphan_keys_df, key).withColumn(flag, F.lit(True)),
            key,
            "left",
        )
    return flagged_df.withColumn("_orphan", F.coalesce(*flag_columns.values())).drop(
        *flag_columns.values()
    )
