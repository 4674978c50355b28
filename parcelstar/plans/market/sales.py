"""Sales aggregates over the fact rows (all dated records). Non-positive prices are treated as NULL."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from parcelstar.functions.columns import alias_columns
from parcelstar.functions.dates import utc_date, utc_year
from parcelstar.functions.measures import positive_or_null
from parcelstar.model import StarSchema
from parcelstar.plans.records import (
    county_or_default,
    filter_dated_records,
    type_or_default,
)
from parcelstar.plans.transform.stars import with_dimension_attributes

QUARTERS = (1, 2, 3, 4)
MAX_BEDROOM_BAND = 5


def sales_measures() -> list[Column]:
    """Return the standard dashboard measures: ``sales``, ``priced_sales``, ``total_price`` and ``avg_price``."""
    price = positive_or_null("last_sale_price")
    return alias_columns(
        sales="count(*)",
        priced_sales=F.count(price),
        total_price=F.coalesce(F.sum(price), F.lit(0.0)),
        avg_price=F.avg(price),
    )


def aggregate_star(
    tables: Mapping[str, DataFrame],
    star: StarSchema,
    group_by: Sequence[str],
    measures: Sequence[Column] | None = None,
) -> DataFrame:
    """Aggregate the fact table of a built or loaded star schema by any of its dimension attributes."""
    return (
        with_dimension_attributes(tables, star, group_by)
        .groupBy(*group_by)
        .agg(*(measures or sales_measures()))
    )


def aggregate_by_state_and_year(records: DataFrame) -> DataFrame:
    """Compute the standard measures per state and sale year directly from records, without building a star schema."""
    return (
        filter_dated_records(records)
        .groupBy("state", utc_year("sale_time").alias("sale_year"))
        .agg(*sales_measures())
    )


def build_geography_rollup(records: DataFrame) -> DataFrame:
    """Roll up sales by state, county, city and ZIP code. ``depth`` ranges from 0 (grand total) to 4 (ZIP code)."""
    levels = ["state", "county", "city", "zip_code"]
    facts = filter_dated_records(records).withColumn("county", county_or_default())
    measures = {
        "sales": "count(*)",
        "properties": "count(DISTINCT nullif(property_id, ''))",
        "avg_price": F.avg(positive_or_null("last_sale_price")),
        "avg_square_footage": F.avg(positive_or_null("square_footage")),
        "avg_bedrooms": F.avg(positive_or_null("bedrooms")),
    }
    totals = facts.rollup(*levels).agg(
        *alias_columns(depth=len(levels) - F.bit_count(F.grouping_id()), **measures)
    )
    return totals.select("depth", *levels, *measures)


def compute_monthly_trend(records: DataFrame) -> DataFrame:
    """Compute gap-filled monthly sales and prices per state, with trailing 12-month measures and year-over-year change."""
    price = positive_or_null("last_sale_price")
    facts = filter_dated_records(records).where("state IS NOT NULL")
    monthly_totals = facts.groupBy(
        "state", F.trunc(utc_date("sale_time"), "month").alias("month_start")
    ).agg(*alias_columns(sales="count(*)", priced=F.count(price), total=F.sum(price)))
    # There is now one row per state and month, so window partition size is bounded by the date range.
    state_window = Window.partitionBy("state").orderBy("month_start")
    gap_end = F.coalesce(
        F.add_months(F.lead("month_start").over(state_window), -1), "month_start"
    )
    all_months = monthly_totals.withColumn("last_idle", gap_end).selectExpr(
        "state",
        "struct(sales, priced, total) AS sold",
        "posexplode(sequence(month_start, last_idle, INTERVAL 1 MONTH)) AS (idle_months, month_start)",
    )
    trailing_window = state_window.rowsBetween(-11, 0)
    trend = all_months.withColumn(
        "sold", F.expr("if(idle_months = 0, sold, NULL)")
    ).select(
        "state",
        "month_start",
        *alias_columns(
            sales="coalesce(sold.sales, 0)",
            avg_price="try_divide(sold.total, sold.priced)",
            sales_12m=F.coalesce(F.sum("sold.sales").over(trailing_window), F.lit(0)),
            avg_price_12m=F.try_divide(
                F.sum("sold.total").over(trailing_window),
                F.sum("sold.priced").over(trailing_window),
            ),
        ),
    )
    return trend.withColumn(
        "year_factor",
        F.col("avg_price_12m") / F.lag("avg_price_12m", 12).over(state_window),
    )


def pivot_quarterly_sales(records: DataFrame) -> DataFrame:
    """Pivot sale count and mean price by quarter per property type and year, adding each type's share of annual sales."""
    sale_date = utc_date("sale_time")
    facts = filter_dated_records(records).select(
        type_or_default(),
        *alias_columns(
            sale_year=F.year(sale_date),
            quarter=F.quarter(sale_date),
            price=positive_or_null("last_sale_price"),
        ),
    )
    pivoted = facts.groupBy("property_type", "sale_year").agg(
        *alias_columns(
            **{
                f"q{quarter}_sales": f"count_if(quarter = {quarter})"
                for quarter in QUARTERS
            }
        ),
        *alias_columns(
            **{
                f"q{quarter}_avg_price": f"avg(price) FILTER (WHERE quarter = {quarter})"
                for quarter in QUARTERS
            }
        ),
        F.count("*").alias("sales"),
    )
    year_share = F.col("sales") / F.sum("sales").over(Window.partitionBy("sale_year"))
    return pivoted.withColumn("year_share", year_share).drop("sales")


def build_occupancy_cube(records: DataFrame) -> DataFrame:
    """Build a cube of owner occupancy and mean price over state, property type and bedroom band."""
    dimensions = ["state", "property_type", "bedroom_band"]
    bedroom_band = F.expr(
        f"int(floor(least(greatest(bedrooms, 0), {MAX_BEDROOM_BAND})))"
    ).alias("bedroom_band")
    price = positive_or_null("last_sale_price")
    # Pre-aggregate at the finest grain, because the cube expands each input row into eight.
    grouped = filter_dated_records(records).groupBy(
        "state", type_or_default(), bedroom_band
    )
    pre_aggregated = grouped.agg(
        *alias_columns(
            facts="count(*)",
            flagged="count(owner_occupied)",
            occupied="count_if(owner_occupied)",
            priced=F.count(price),
            total=F.sum(price),
        )
    )
    measures = {
        "sales": "sum(facts)",
        "flag_missing": "sum(facts - flagged)",
        "occupied_share": "sum(occupied) / sum(facts)",
        "avg_price": "try_divide(sum(total), sum(priced))",
    }
    cube = pre_aggregated.cube(*dimensions).agg(
        *alias_columns(rolled_up="int(grouping_id())", **measures)
    )
    return cube.select("rolled_up", *dimensions, *measures)
