"""Validation queries for primary key, foreign key and column type constraints, which Parquet tables do not enforce.

Foreign keys are unpivoted to long format, with one narrow ``(key_column, key)`` row per fact and dimension. A single
join then checks all dimensions without involving the wide fact rows.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelstar.functions.cells import needs_validation, cell_validation_error
from parcelstar.functions.columns import alias_columns
from parcelstar.model import Table
from parcelstar.operators.joins import broadcast_if_small
from parcelstar.operators.stacking import union_with_label

MEMBER_KEY_COLUMNS = ["key_column", "key"]


def unpivot_foreign_keys(
    df: DataFrame, key_cols: Sequence[str], id_cols: Sequence[str] = ()
) -> DataFrame:
    """Unpivot ``key_cols`` to long format, keeping ``id_cols`` and dropping NULL keys."""
    return df.unpivot(list(id_cols), list(key_cols), *MEMBER_KEY_COLUMNS).where(
        "key IS NOT NULL"
    )


def union_dimension_keys(dimensions: Mapping[str, DataFrame]) -> DataFrame:
    """Union the keys of all dimensions in long format. ``dimensions`` maps each key column to its table."""
    return union_with_label(
        {
            key_col: df.select(F.col(key_col).alias("key"))
            for key_col, df in dimensions.items()
        },
        "key_column",
    )


def filter_by_key_column(long_df: DataFrame, key_col: str) -> DataFrame:
    """Filter a long-format table to one key column and rename ``key`` to that column's name."""
    return (
        long_df.where(F.col("key_column") == key_col)
        .drop("key_column")
        .withColumnRenamed("key", key_col)
    )


def find_orphan_keys(
    facts: DataFrame, dimensions: Mapping[str, DataFrame]
) -> DataFrame:
    """Return the foreign keys that have no matching dimension row, in long format. NULL keys are ignored.

    Keys are deduplicated before the join, so hot keys cause no skew.
    """
    referenced_keys = unpivot_foreign_keys(facts, list(dimensions)).distinct()
    return broadcast_if_small(
        referenced_keys.join(
            union_dimension_keys(dimensions), MEMBER_KEY_COLUMNS, "anti"
        )
    )


def find_primary_key_violations(
    df: DataFrame, key_col: str, within: Sequence[str] = ()
) -> DataFrame:
    """Return NULL or duplicate primary key values, each with its line count and first and last line numbers."""
    key_stats = df.groupBy(*within, key_col).agg(
        *alias_columns(
            line_count="count(*)",
            first_line_no="min(line_no)",
            last_line_no="max(line_no)",
        )
    )
    return key_stats.where(f"line_count > 1 OR `{key_col}` IS NULL")


def find_invalid_cells(df: DataFrame, table: Table) -> DataFrame:
    """Return one row per string cell that is invalid for its warehouse column, with the error in ``problem``."""
    dtypes = dict(df.dtypes)
    checks = [
        F.struct(
            *alias_columns(
                column_name=F.lit(field.name),
                cell=field.name,
                problem=cell_validation_error(field),
            )
        )
        for field in table.fields
        if needs_validation(field) and dtypes[field.name] == "string"
    ]
    return df.select("line_no", F.inline(F.array(*checks))).where("problem IS NOT NULL")
