"""Price and size helpers. The source encodes missing values as 0 or a negative number."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from parcelstar.functions.columns import as_column


def positive_or_null(value: Column | str) -> Column:
    """Replace non-positive values with NULL so that aggregates ignore them."""
    value = as_column(value)
    return F.when(value > 0, value)
