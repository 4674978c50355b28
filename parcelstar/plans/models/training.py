"""Shared training utilities: feature preparation and a deterministic train/holdout split."""

from __future__ import annotations

from itertools import accumulate

from pyspark.ml import Transformer
from pyspark.ml.feature import FeatureHasher, VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcelstar.plans.records import PLAUSIBLE_SQUARE_FEET, PLAUSIBLE_YEARS_BUILT
from parcelstar.scratch import checkpointed

HOLDOUT_FRACTION = 0.2
FEATURES_COL = "inputs"

# Valid range for each numeric building attribute. Out-of-range values are treated as missing.
PLAUSIBLE_RANGES = {
    "square_footage": PLAUSIBLE_SQUARE_FEET,
    "lot_size": (50, 5_000_000),
    "bedrooms": (1, 20),
    "bathrooms": (0.5, 20),
    "year_built": PLAUSIBLE_YEARS_BUILT,
}

_NUM_HASH_BUCKETS = 1000


def null_if_implausible(col_name: str) -> Column:
    """Return a building attribute as a double, or NULL if it is outside its plausible range."""
    low, high = PLAUSIBLE_RANGES[col_name]
    return F.expr(f"if({col_name} BETWEEN {low} AND {high}, double({col_name}), NULL)")


def with_holdout_flag(properties: DataFrame, label_col: str) -> tuple[DataFrame, int]:
    """Flag about 20% of the labelled rows as ``held_out`` and return the DataFrame and the training row count.

    Property ids are hashed into a fixed number of buckets, and those below a cutoff are held out. Choosing the cutoff
    from bucket counts keeps the fraction accurate on small datasets and is independent of partitioning.
    """
    properties = checkpointed(properties)
    bucket = F.pmod(
        F.xxhash64("property_id", F.lit("held out")), F.lit(_NUM_HASH_BUCKETS)
    )
    has_label = F.col(label_col).isNotNull()
    bucket_counts = dict(properties.where(has_label).groupBy(bucket).count().collect())
    cumulative_counts = list(
        accumulate(
            (bucket_counts.get(index, 0) for index in range(_NUM_HASH_BUCKETS)),
            initial=0,
        )
    )
    cutoff = min(
        range(_NUM_HASH_BUCKETS),
        key=lambda index: abs(
            cumulative_counts[index] - HOLDOUT_FRACTION * cumulative_counts[-1]
        ),
    )
    return (
        properties.withColumn("held_out", has_label & (bucket < cutoff)),
        cumulative_counts[-1] - cumulative_counts[cutoff],
    )


def get_training_rows(properties: DataFrame, label_col: str) -> DataFrame:
    """Return the labelled rows that are not held out."""
    return properties.where(f"{label_col} IS NOT NULL AND NOT held_out")


def build_feature_stages(
    numeric_cols: list[str], categorical_hash_sizes: dict[str, int]
) -> list[Transformer]:
    """Build the feature vector stages. Each categorical column is hashed separately, so no vocabulary is collected."""
    hashers = [
        FeatureHasher(
            inputCols=[name],
            categoricalCols=[name],
            outputCol=f"{name}_slots",
            numFeatures=num_features,
        )
        for name, num_features in categorical_hash_sizes.items()
    ]
    input_cols = [*numeric_cols, *(f"{name}_slots" for name in categorical_hash_sizes)]
    return [*hashers, VectorAssembler(inputCols=input_cols, outputCol=FEATURES_COL)]
