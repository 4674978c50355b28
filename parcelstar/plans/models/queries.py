"""Query entry points that fit models to the records in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from parcelstar.plans.models import imputation, indexes, patterns, sale_price
from parcelstar.sources.store import TableStore
from parcelstar.sources.tables import read_records


def county_price_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each county's price elasticity with respect to floor area and its yearly price growth."""
    return indexes.fit_county_regressions(read_records(spark, data_dir))


def zip_year_price_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate price levels by ZIP code and year that remain stable where sales are sparse."""
    return indexes.fit_zip_year_levels(read_records(spark, data_dir))


def repeat_sales_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a yearly house price index that controls for changes in the mix of homes sold."""
    return indexes.compute_repeat_sales_index(read_records(spark, data_dir))


def sale_price_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a price for every current sale and save the model to the shared scratch directory."""
    return sale_price.fit_and_predict(
        read_records(spark, data_dir), TableStore.in_scratch(spark, "price-model")
    )


def property_type_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every property's type, for imputing 'Unknown' values."""
    return imputation.predict_property_types(read_records(spark, data_dir))


def owner_occupancy_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each property is owner-occupied."""
    return imputation.predict_occupancy(read_records(spark, data_dir))


def market_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster properties into eight segments by price, size and age."""
    return patterns.assign_market_segments(read_records(spark, data_dir))


def feature_bundles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the feature combinations shared by at least 5% of the properties."""
    return patterns.mine_frequent_feature_sets(read_records(spark, data_dir))
