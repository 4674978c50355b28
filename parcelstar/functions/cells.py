"""Parse and validate text cells for loading into typed warehouse columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from parcelstar.functions.dates import DATE_PATTERN
from parcelstar.functions.text import NOT_AVAILABLE
from parcelstar.model import Field, FieldType

# Cell values that are loaded as NULL.
BLANK_CELLS = ("", " ", NOT_AVAILABLE)

# Spark's casts also accept values such as 'NaN', '1d' and '2020-1', so validate the format before casting.
_INTEGER_PATTERN = r"\A *[+-]?\d+ *\z"
_TYPE_PATTERNS = {
    FieldType.NUMBER: r"\A *[+-]?(\d++\.?\d*+|\.\d++)([eE][+-]?\d+)? *\z",
    FieldType.WHOLE: _INTEGER_PATTERN,
    FieldType.KEY: _INTEGER_PATTERN,
    FieldType.DATE: rf"\A{DATE_PATTERN}( |\z)",
}
_CONVERSIONS = {
    FieldType.NUMBER: "if(abs(try_cast({cell} AS double)) < double('Infinity'), try_cast({cell} AS double), NULL)",
    FieldType.WHOLE: "try_cast({cell} AS int)",
    FieldType.KEY: "try_cast({cell} AS bigint)",
    FieldType.DATE: "try_cast(left({cell}, 10) AS date)",
}


def _not_blank_sql(field: Field, null_values: tuple[str, ...]) -> str:
    if not null_values:
        return f"`{field.name}` IS NOT NULL"
    return f"`{field.name}` NOT IN ({', '.join(map(repr, null_values))})"


def _cast_sql(field: Field) -> str:
    cell = f"`{field.name}`"
    if field.kind is FieldType.TEXT:
        return cell
    return f"if({cell} RLIKE r'{_TYPE_PATTERNS[field.kind]}', {_CONVERSIONS[field.kind].format(cell=cell)}, NULL)"


def parse_cell(field: Field, null_values: tuple[str, ...] = BLANK_CELLS) -> Column:
    """Cast a text cell to the field's type, returning NULL if it is blank or invalid."""
    return F.expr(f"if({_not_blank_sql(field, null_values)}, {_cast_sql(field)}, NULL)")


def needs_validation(field: Field) -> bool:
    """Return whether the field has a type or length constraint to validate."""
    return field.kind is not FieldType.TEXT or field.max_length is not None


def cell_validation_error(
    field: Field, null_values: tuple[str, ...] = BLANK_CELLS, value: str | None = None
) -> Column:
    """Return a cell's error code ('not_number', 'not_date', 'too_long', ...), or NULL if it is valid.

    ``value`` names a column that already holds the result of ``parse_cell``, to avoid parsing the cell twice.
    """
    if field.kind is FieldType.TEXT:
        invalid_condition = f"length(`{field.name}`) > {field.max_length or 'NULL'}"
        error_code = "too_long"
    else:
        invalid_condition = f"{value or _cast_sql(field)} IS NULL"
        error_code = f"not_{field.kind.name.lower()}"
    return F.expr(
        f"if({invalid_condition} AND {_not_blank_sql(field, null_values)}, '{error_code}', NULL)"
    )
