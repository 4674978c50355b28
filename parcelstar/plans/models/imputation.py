"""Model-based imputation of property type and owner occupancy, which cleaning can only fill with defaults."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.regression import DecisionTreeRegressor
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcelstar.functions.columns import alias_columns
from parcelstar.functions.text import UNKNOWN, null_if_in, tidy_name
from parcelstar.operators.salting import with_group_aggregates
from parcelstar.plans.matching.parties import is_organisation
from parcelstar.plans.models.decision_list import predict_labels
from parcelstar.plans.models.training import (
    FEATURES_COL,
    PLAUSIBLE_RANGES,
    build_feature_stages,
    null_if_implausible,
    get_training_rows,
    with_holdout_flag,
)
from parcelstar.plans.records import get_current_records, owner_name

_BANDS_PER_DOUBLING = (1, 3, 16, 64, 256)
_MISSING_SENTINEL = -1.0
_SEED = 1


def _building_features() -> dict[str, Column]:
    numeric_features = {
        name: F.coalesce(null_if_implausible(name), F.lit(_MISSING_SENTINEL))
        for name in PLAUSIBLE_RANGES
    }
    return {
        **numeric_features,
        "has_unit": F.expr("coalesce(address_line2 RLIKE '[0-9#]', false)"),
    }


def predict_property_types(records: DataFrame) -> DataFrame:
    """Predict each property's type from size, lot, units, zoning and address. Predictions are NULL if there are no labels.

    The type is free text with unbounded cardinality, so a decision list is used to support any number of classes.
    """
    unit_count = F.try_variant_get(F.try_parse_json("features"), "$.unitCount", "int")
    feature_exprs = {
        **_building_features(),
        "units": F.coalesce(unit_count, F.lit(_MISSING_SENTINEL)),
        "zoning": F.expr("nvl(zoning, '')"),
    }
    label = null_if_in("property_type", ("", " ", UNKNOWN))
    properties, _ = with_holdout_flag(
        get_current_records(
            records, *alias_columns(actual_type=label, **feature_exprs)
        ),
        "actual_type",
    )
    features = {name: [F.col(name)] for name in feature_exprs}
    features["year_built"] = [
        F.floor(F.col("year_built") / bin_width) for bin_width in (40, 10, 1)
    ]
    for area_col in ("square_footage", "lot_size"):
        features[area_col] = [
            F.floor(F.log2(F.col(area_col) + 2) * bands)
            for bands in _BANDS_PER_DOUBLING
        ]
    predictions = predict_labels(
        properties,
        "record_no",
        F.expr("if(held_out, NULL, actual_type)"),
        [*features.values()],
    )
    joined = properties.join(predictions, "record_no")
    return joined.selectExpr(
        "property_id", "actual_type", "held_out", "prediction AS predicted_type"
    )


def predict_occupancy(records: DataFrame) -> DataFrame:
    """Predict the probability that each property is owner-occupied, mainly from the owner's property count.

    A regression tree on the binary label predicts each leaf's positive rate. With no labels, the probability is 0.5.
    """
    building_features = _building_features()
    current_records = get_current_records(
        records,
        "owner_occupied",
        "property_type",
        *alias_columns(name=tidy_name(owner_name()), **building_features),
    )
    owner_features = {
        "holdings": F.when(F.col("name").isNull(), _MISSING_SENTINEL).otherwise(
            F.col("holdings")
        ),
        "is_organisation": F.coalesce(is_organisation("name"), F.lit(False)),
    }
    with_features = (
        with_group_aggregates(
            current_records, ["name"], "record_no", holdings="count(*)"
        )
        .withColumns(owner_features)
        .drop("name")
    )
    properties, training_count = with_holdout_flag(with_features, "owner_occupied")
    output_cols = ["property_id", "owner_occupied", "held_out"]
    if not training_count:
        return properties.select(*output_cols, F.lit(0.5).alias("probability"))
    training_rows = get_training_rows(properties, "owner_occupied").withColumn(
        "label", F.col("owner_occupied").cast("double")
    )
    tree = DecisionTreeRegressor(
        featuresCol=FEATURES_COL,
        predictionCol="probability",
        maxDepth=6,
        minInstancesPerNode=20,
        seed=_SEED,
    )
    model = Pipeline(
        stages=[
            *build_feature_stages(
                [*building_features, *owner_features], {"property_type": 64}
            ),
            tree,
        ]
    ).fit(training_rows)
    return model.transform(properties).select(*output_cols, "probability")
