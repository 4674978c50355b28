"""Sale price prediction from building attributes, sale date and location."""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelstar.concurrency import run_concurrently
from parcelstar.functions.columns import alias_columns
from parcelstar.operators.joins import broadcast_if_small, lookup_join
from parcelstar.plans.models.training import (
    FEATURES_COL,
    PLAUSIBLE_RANGES,
    build_feature_stages,
    null_if_implausible,
    get_training_rows,
    with_holdout_flag,
)
from parcelstar.plans.records import MIN_MARKET_PRICE, get_current_sales
from parcelstar.scratch import checkpointed
from parcelstar.sources.store import TableStore

# Ordered from coarse to fine. Each level is fitted to the residuals of the previous levels.
LOCATION_EFFECT_KEYS = {"county_effects": ["state", "county"], "zip_effects": ["zip5"]}

# Pseudo-count of zero-residual sales that shrinks each location effect towards 0.
_PRIOR_SALES = 2

# Log-price residuals are clipped to this magnitude to limit the impact of data entry errors on location effects.
_MAX_RESIDUAL = 1.5

_MAX_LOG_PRICE = 40.0


@dataclass(frozen=True)
class PriceModel:
    """Regression of ln(price) on building attributes and sale year, with additive county and ZIP code effects.

    The effects are joined from lookup tables, so the model scales to any number of locations.
    """

    regression: PipelineModel
    place_effects: dict[str, DataFrame]

    @classmethod
    def fit(cls, sales: DataFrame) -> PriceModel:
        """Fit the model to sales labelled with ``actual_price``."""
        training_rows = _with_model_features(sales).withColumn(
            "log_price", F.log("actual_price")
        )
        numeric_cols = [
            "years_since_2000",
            *(
                f"{prefix}_{name}"
                for name in PLAUSIBLE_RANGES
                for prefix in ("log", "no")
            ),
        ]
        regressor = LinearRegression(
            featuresCol=FEATURES_COL,
            labelCol="log_price",
            predictionCol="log_estimate",
            regParam=1e-4,
            solver="normal",
        )
        stages = build_feature_stages(numeric_cols, {"type_key": 256, "sale_year": 128})
        regression = Pipeline(stages=[*stages, regressor]).fit(training_rows)
        location_cols = [
            name for keys in LOCATION_EFFECT_KEYS.values() for name in keys
        ]
        residuals = checkpointed(
            regression.transform(training_rows).selectExpr(
                *location_cols, "log_price - log_estimate AS error"
            )
        )
        effect_sql = f"sum(least(greatest(error, -{_MAX_RESIDUAL}), {_MAX_RESIDUAL})) / (count(*) + {_PRIOR_SALES})"
        location_effects = {}
        for level, keys in LOCATION_EFFECT_KEYS.items():
            location_effects[level] = broadcast_if_small(
                residuals.groupBy(*keys).agg(*alias_columns(effect=effect_sql))
            )
            residuals = lookup_join(
                residuals, location_effects[level], keys
            ).selectExpr(*location_cols, "error - effect AS error")
        return cls(regression, location_effects)

    def estimate(self, sales: DataFrame) -> DataFrame:
        """Add an ``estimated_price`` column that is finite and positive for any input."""
        scored = self.regression.transform(_with_model_features(sales)).select(
            *sales.columns, "zip5", "log_estimate"
        )
        for level, keys in LOCATION_EFFECT_KEYS.items():
            with_effect = lookup_join(scored, self.place_effects[level], keys)
            scored = with_effect.withColumn(
                "log_estimate", F.expr("log_estimate + coalesce(effect, 0)")
            ).drop("effect")
        price_sql = f"exp(least(greatest(log_estimate, 0), {_MAX_LOG_PRICE}))"
        return scored.select(*sales.columns, *alias_columns(estimated_price=price_sql))

    def save(self, store: TableStore) -> None:
        """Save the model to ``store``, replacing any existing model."""
        model_dir = f"regressions/{uuid.uuid4().hex}"
        _, written_tables = run_concurrently(
            store.spark,
            lambda: self.regression.save(f"{store.root}/{model_dir}"),
            lambda: store.write_all(self.place_effects),
        )
        store.commit(written_tables, notes={"regression": model_dir})

    @classmethod
    def load(cls, store: TableStore) -> PriceModel:
        """Load the most recently saved model from ``store``."""
        return cls(
            PipelineModel.load(f"{store.root}/{store.notes['regression']}"),
            store.read_all(),
        )


def _with_model_features(sales: DataFrame) -> DataFrame:
    feature_exprs = {
        "years_since_2000": F.expr("least(greatest(sale_year, 1900), 2100) - 2000D"),
        "type_key": F.lower("property_type"),
        "zip5": F.substring("zip_code", 1, 5),
    }
    for name in PLAUSIBLE_RANGES:
        feature_exprs[f"log_{name}"] = F.coalesce(
            F.log(null_if_implausible(name) / PLAUSIBLE_RANGES[name][0]), F.lit(0.0)
        )
        feature_exprs[f"no_{name}"] = null_if_implausible(name).isNull()
    return sales.withColumns(feature_exprs)


def prepare_sales_for_scoring(records: DataFrame) -> DataFrame:
    """Return each property's current sale with the model inputs and ``actual_price`` (NULL for nominal prices)."""
    price = F.when(
        F.col("last_sale_price") >= MIN_MARKET_PRICE, F.col("last_sale_price")
    ).alias("actual_price")
    return get_current_sales(
        records,
        price,
        "state",
        "county",
        "zip_code",
        "property_type",
        *PLAUSIBLE_RANGES,
    )


def fit_and_predict(records: DataFrame, store: TableStore) -> DataFrame:
    """Fit a model on the training split, save it and score every sale. Estimates are NULL without training data."""
    sales, training_count = with_holdout_flag(
        prepare_sales_for_scoring(records), "actual_price"
    )
    if training_count:
        model = PriceModel.fit(get_training_rows(sales, "actual_price"))
        model.save(store)
        sales = model.estimate(sales)
    else:
        sales = sales.withColumn("estimated_price", F.lit(None).cast("double"))
    return sales.select("property_id", "actual_price", "held_out", "estimated_price")
