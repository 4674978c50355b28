"""Queries that build the dashboard tables from the records in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from parcelstar.model import DATES, FULL_STAR, LOCATIONS
from parcelstar.plans.market import places, prices, sales, taxes
from parcelstar.plans.transform.cleaning import clean
from parcelstar.plans.transform.stars import build_star
from parcelstar.sources.tables import read_records


def sales_by_state_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sale counts and prices by state and year."""
    return sales.aggregate_by_state_and_year(read_records(spark, data_dir))


def star_sales_by_state_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute ``sales_by_state_year`` from the star schema, using the location and date dimensions."""
    star = FULL_STAR.with_only(LOCATIONS, DATES)
    return sales.aggregate_star(
        build_star(clean(read_records(spark, data_dir)), star),
        star,
        ["state", "sale_year"],
    )


def geography_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up sales, floor area and bedrooms from ZIP code level to the grand total."""
    return sales.build_geography_rollup(read_records(spark, data_dir))


def monthly_sales_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly sales and prices per state, with trailing 12-month measures."""
    return sales.compute_monthly_trend(read_records(spark, data_dir))


def quarterly_sales_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot sales by quarter for each property type and year."""
    return sales.pivot_quarterly_sales(read_records(spark, data_dir))


def occupancy_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return owner occupancy and prices for every combination of dashboard filters."""
    return sales.build_occupancy_cube(read_records(spark, data_dir))


def price_per_sqft_by_zip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exact quartiles of the price per square foot for each ZIP code and year."""
    return prices.compute_price_per_sqft_quartiles(read_records(spark, data_dir))


def top_sales_per_county(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten highest-priced sales in each county."""
    return prices.get_top_sales(read_records(spark, data_dir))


def price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find outliers that would distort averages, such as nominal prices and data entry errors."""
    return prices.find_price_outliers(read_records(spark, data_dir))


def feature_price_premium(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each feature's property count and price premium relative to the local market."""
    return prices.compute_feature_premiums(read_records(spark, data_dir))


def trailing_zip_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each sale to the sales in its ZIP code over the trailing year."""
    return prices.compare_to_trailing_sales(read_records(spark, data_dir))


def tax_burden_by_county(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the effective tax rate and like-for-like assessment growth for each county."""
    return taxes.compute_tax_burden(read_records(spark, data_dir))


def assessment_ratio_study(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each county's assessment uniformity against sale prices."""
    return taxes.compute_assessment_ratios(read_records(spark, data_dir))


def sales_map_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate properties into map grid cells at three zoom levels."""
    return places.aggregate_map_cells(read_records(spark, data_dir))


def dense_market_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find dense market areas using only coordinates."""
    return places.find_dense_areas(read_records(spark, data_dir))


def nearest_comparable_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each property's five nearest sales of the same type within one kilometre."""
    return places.find_comparable_sales(read_records(spark, data_dir))
