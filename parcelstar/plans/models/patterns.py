"""Unsupervised models: market segmentation and frequent itemset mining of property features."""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.ml.clustering import KMeans
from pyspark.ml.fpm import FPGrowth
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelstar.functions.columns import alias_columns
from parcelstar.functions.nested import feature_entries
from parcelstar.operators.joins import lookup_join
from parcelstar.plans.records import (
    MIN_MARKET_PRICE,
    PLAUSIBLE_SQUARE_FEET,
    PLAUSIBLE_YEARS_BUILT,
    get_current_records,
)
from parcelstar.scratch import checkpointed

_SEGMENT_FEATURES = ("ln(last_sale_price)", "ln(square_footage)", "double(year_built)")


def assign_market_segments(records: DataFrame, num_segments: int = 8) -> DataFrame:
    """Assign a 1-based k-means ``segment`` by standardised log price, log size and year built, dropping implausible rows."""
    input_cols = ["last_sale_price", "square_footage", "year_built"]
    properties = checkpointed(
        get_current_records(records, *input_cols)
        .where(F.col("last_sale_price") >= MIN_MARKET_PRICE)
        .where(F.col("square_footage").between(*PLAUSIBLE_SQUARE_FEET))
        .where(F.col("year_built").between(*PLAUSIBLE_YEARS_BUILT))
        .select("property_id", *input_cols)
    )
    feature_stats = properties.selectExpr(
        *(
            f"struct(avg({feature}), if(min({feature}) < max({feature}), stddev_pop({feature}), 0))"
            for feature in _SEGMENT_FEATURES
        )
    ).first()
    scaled_features = [
        f"({feature} - {mean!r}D) / {stddev!r}D"
        for feature, (mean, stddev) in zip(_SEGMENT_FEATURES, feature_stats)
        if stddev
    ]
    if not scaled_features:
        return properties.withColumn("segment", F.lit(1))
    with_features = properties.withColumn(
        "point", array_to_vector(F.array(*map(F.expr, scaled_features)))
    )
    model = KMeans(
        featuresCol="point", k=num_segments, maxIter=50, tol=0.02, seed=1
    ).fit(with_features)
    return model.transform(with_features).select(
        *properties.columns, (F.col("prediction") + 1).alias("segment")
    )


def mine_frequent_feature_sets(
    records: DataFrame, min_support: Fraction = Fraction(5, 100)
) -> DataFrame:
    """Find the feature itemsets shared by at least ``min_support`` of the properties, using parallel FP-growth.

    Each item is 'key=value' for a string feature or a true flag. ``lift`` is the ratio of an itemset's observed support
    to its expected support if the items were independent.
    """
    entries = get_current_records(records, "features").select(
        feature_entries("features").alias("entries")
    )
    present_entries_sql = (
        "filter(entries, entry -> NOT entry.is_flag OR entry.feature_value = 'true')"
    )
    items_sql = f"array_distinct(transform({present_entries_sql}, entry -> entry.feature || '=' || entry.feature_value))"
    baskets = checkpointed(entries.select(*alias_columns(items=items_sql))).where(
        "items IS NOT NULL"
    )
    basket_count = max(baskets.count(), 1)
    # Subtract 0.5 from the minimum count so that floating-point error cannot shift the threshold.
    support_threshold = (math.ceil(basket_count * min_support) - 0.5) / basket_count
    itemsets = checkpointed(
        FPGrowth(itemsCol="items", minSupport=support_threshold)
        .fit(baskets)
        .freqItemsets
    )
    item_support = itemsets.where("size(items) = 1").selectExpr(
        "items[0] AS item", f"freq / {basket_count} AS share"
    )
    exploded_items = itemsets.selectExpr(
        "sort_array(items) AS bundle", "freq", "explode(items) AS item"
    )
    expected_support = (
        lookup_join(exploded_items, item_support, ["item"])
        .groupBy("bundle", "freq")
        .agg(F.product("share").alias("chance"))
    )
    return expected_support.select(
        *alias_columns(
            bundle="array_join(bundle, ' | ')",
            item_count="size(bundle)",
            properties="freq",
            support=f"freq / {basket_count}",
            lift=f"freq / {basket_count} / chance",
        )
    )
