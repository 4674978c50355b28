"""Small helpers for composing expressions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, Window, WindowSpec
from pyspark.sql import functions as F


def as_column(col: Column | str) -> Column:
    """Convert a column name to a ``Column``, returning an existing ``Column`` unchanged."""
    return F.col(col) if isinstance(col, str) else col


def alias_columns(**expressions: Column | str) -> list[Column]:
    """Alias each column or SQL expression with its keyword, for use in ``select`` and ``agg``."""
    return [
        (F.expr(expr) if isinstance(expr, str) else expr).alias(name)
        for name, expr in expressions.items()
    ]


def sum_preceding(expr: str, window: WindowSpec) -> Column:
    """Sum a SQL expression over the preceding rows of an ordered window. The expression must never be NULL."""
    return F.sum(F.expr(expr)).over(
        window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ) - F.expr(expr)


def evaluate_once(expr: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(expr)``, evaluating an expensive ``expr`` only once even if ``func`` references it repeatedly."""
    return F.get(F.transform(F.array(expr), func), 0)
