"""Parse sale timestamps and extract date parts. All results are independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from parcelstar.functions.columns import as_column

SECONDS_PER_DAY = 86_400

_MONTH_NAMES = "January February March April May June July August September October November December".split()

DATE_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d"
_TIMESTAMP_PATTERN = rf"\A{DATE_PATTERN}T\d\d:\d\d:\d\d\.\d{{1,9}}(Z|[+-]\d\d:?\d\d)\z"


def parse_iso_timestamp(text: Column | str) -> Column:
    """Parse an ISO 8601 timestamp with fractional seconds and a UTC offset, returning NULL for any other input.

    The regex validates the format. The cast rejects invalid dates, times and offsets, and truncates to microseconds.
    """
    text = as_column(text)
    return F.when(text.rlike(_TIMESTAMP_PATTERN), text.try_cast("timestamp"))


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(timestamp) / SECONDS_PER_DAY))


def utc_year(timestamp: Column | str) -> Column:
    """Return the UTC year of a timestamp."""
    return F.year(utc_date(timestamp))


def format_utc_timestamp(timestamp: Column | str) -> Column:
    """Format a timestamp as ``YYYY-MM-DD hh:mm:ss+00:00``, dropping fractional seconds."""
    utc_ntz = F.expr("TIMESTAMP_NTZ '1970-01-01'") + F.unix_seconds(timestamp) * F.expr(
        "INTERVAL 1 SECOND"
    )
    return F.concat(utc_ntz.cast("string"), F.lit("+00:00"))


def calendar_parts(timestamp: Column | str) -> dict[str, Column]:
    """Return the year, month, full English month name and quarter of a sale timestamp, in UTC."""
    sale_date = utc_date(timestamp)
    return {
        "sale_year": F.year(sale_date),
        "sale_month": F.month(sale_date),
        "month_name": F.elt(F.month(sale_date), *map(F.lit, _MONTH_NAMES)),
        "sale_quarter": F.quarter(sale_date),
    }
