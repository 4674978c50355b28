"""Test least squares fits against dense NumPy solutions, and trained models by their holdout accuracy."""

import math
import random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from parcelstar.plain_sql import get_plain_sql
from parcelstar.plans.models import imputation, indexes, patterns, queries, sale_price
from parcelstar.plans.models.decision_list import predict_labels
from parcelstar.sources.store import TableStore
from parcelstar.sources.tables import read_records
from tests.building import (
    get_final_plan,
    make_df,
    records,
    collect_sorted,
    settings,
    sold,
)
from tests.comparing import run_sql


def make_sale(name, year, price, **overrides):
    return {
        "property_id": str(name),
        "last_sale_date": sold(f"{year}-06-01"),
        "last_sale_price": price,
        **overrides,
    }


def assert_valid_holdout_split(result: pd.DataFrame, label_col: str) -> None:
    is_labelled = result[label_col].notna()
    assert 0.1 <= result.held_out[is_labelled].mean() <= 0.3
    assert not result.held_out[~is_labelled].any()


def assert_levels_match_dense_fit(levels_df, sales: pd.DataFrame) -> None:
    design_matrix = pd.get_dummies(
        sales[["zip_code", "sale_year"]].astype(str)
    ).to_numpy(float)
    expected_rates = np.exp(
        design_matrix @ np.linalg.lstsq(design_matrix, np.log(sales.rate))[0]
    )
    actual = {
        (row.zip_code, row.sale_year): row.fitted_rate for row in levels_df.collect()
    }
    assert actual == pytest.approx(
        dict(zip(zip(sales.zip_code, sales.sale_year), expected_rates)), rel=1e-9
    )


def test_zip_year_levels_match_dense_fit_on_sample(spark, sample_dir):
    sales = run_sql(get_plain_sql("rated_sales"), sample_dir).to_pandas()
    valid_sales = sales[
        (sales.last_sale_price >= 1000) & (sales.zip_code.fillna("") != "")
    ]
    assert_levels_match_dense_fit(
        queries.zip_year_price_levels(spark, sample_dir), valid_sales
    )


def test_zip_year_levels_match_dense_fit_with_disconnected_year_groups(spark):
    rng = random.Random(8)
    cells = [(rng.choice("abc"), rng.randrange(2000, 2004)) for _ in range(20)]
    cells += [
        *((rng.choice("xy"), rng.randrange(2010, 2013)) for _ in range(10)),
        ("alone", 1990),
    ]
    sales = pd.DataFrame(
        [(*cell, rng.uniform(2e3, 9e3)) for cell in cells],
        columns=["zip_code", "sale_year", "rate"],
    )
    rows = [
        make_sale(n, year, rate, zip_code=zip_code, square_footage=1.0)
        for n, zip_code, year, rate in sales.itertuples()
    ]
    assert_levels_match_dense_fit(
        indexes.fit_zip_year_levels(records(spark, *rows)), sales
    )


def test_repeat_sales_index_matches_dense_fit_on_sample(spark, sample_dir):
    sales = (
        run_sql(get_plain_sql("sale_history"), sample_dir)
        .to_pandas()
        .query("price >= 1000")
        .sort_values("sale_time")
    )
    sales["year"] = sales.sale_time.dt.year
    pairs = sales.join(
        sales.groupby("property_id")[["year", "price"]].shift().dropna(),
        how="inner",
        rsuffix="_before",
    )
    years, counts, price_index = zip(
        *collect_sorted(queries.repeat_sales_index(spark, sample_dir))
    )
    design_matrix = np.array(
        [
            (pairs.year == year).astype(float) - (pairs.year_before == year)
            for year in years
        ]
    ).T
    log_levels = np.linalg.lstsq(
        design_matrix[:, :-1], np.log(pairs.price / pairs.price_before)
    )[0]
    assert len(years) > 10 and not design_matrix.sum(axis=1).any()
    assert counts == tuple(np.abs(design_matrix).sum(axis=0))
    assert price_index == pytest.approx([*(100 * np.exp(log_levels)), 100], rel=1e-9)


def test_repeat_sales_index_excludes_nominal_prices_and_years_disconnected_from_latest(
    spark,
):
    sales = [
        make_sale("a", 2010, 1e3),
        make_sale("a", 2015, 1.0),
        make_sale("a", 2020, 4e3),
    ]
    sales += [make_sale("b", 1990, 1e3), make_sale("b", 1995, 2e3)]
    assert collect_sorted(
        indexes.compute_repeat_sales_index(records(spark, *sales))
    ) == [(2010, 1, pytest.approx(25)), (2020, 1, 100)]


def test_county_regressions_recover_coefficients_and_return_null_for_degenerate_data(
    spark,
):
    sales_by_county = {
        "exact": [
            (
                2000 + n,
                area := 900.0 + n * n,
                3e5 * (area / 1500) ** 0.8 * 1.05 ** (n - 20),
            )
            for n in range(20)
        ],
        "one year": [(2000, 900.0 + n, 1e5 + n) for n in range(20)],
        "two kinds": [(2000 + n % 2, 900.0 + n % 2 * 700, 1e5 + n) for n in range(20)],
        "uniform": [(2000 + n, 900.0 + n * n, 1e5) for n in range(20)],
        "too few": [(2000 + n, 900.0 + n * n, 1e5 + n) for n in range(19)],
    }
    rows = [
        make_sale(
            (county, n), year, price, square_footage=area, state="QA", county=county
        )
        for county, sales in sales_by_county.items()
        for n, (year, area, price) in enumerate(sales)
    ]
    exact_fit, *degenerate_fits = [
        row[3:]
        for row in collect_sorted(indexes.fit_county_regressions(records(spark, *rows)))
    ]
    assert exact_fit == pytest.approx((3e5, 0.8, 1.05, 1))
    assert degenerate_fits == [(None,) * 4] * 3


def test_price_model_halves_baseline_error_and_reproduces_predictions_after_reload(
    spark, sample_dir, store
):
    records_df = read_records(spark, sample_dir)
    result = (
        sale_price.fit_and_predict(records_df, store)
        .toPandas()
        .set_index("property_id")
        .sort_index()
    )
    assert_valid_holdout_split(result, "actual_price")
    holdout = result[result.held_out]
    train_median = result.actual_price[~result.held_out].median()
    error, baseline_error = (
        (pred / holdout.actual_price - 1).abs().median()
        for pred in (holdout.estimated_price, train_median)
    )
    assert error <= baseline_error / 2
    model = sale_price.PriceModel.load(TableStore(spark, store.root))
    rescored = (
        model.estimate(sale_price.prepare_sales_for_scoring(records_df))
        .toPandas()
        .set_index("property_id")
        .sort_index()
    )
    assert np.allclose(rescored.estimated_price, result.estimated_price)
    outliers_df = records(
        spark,
        make_sale("a", 9999, None, square_footage=1e300, year_built=-5),
        make_sale("b", "0001", None),
    )
    estimates = collect_sorted(
        model.estimate(sale_price.prepare_sales_for_scoring(outliers_df)),
        "estimated_price",
    )
    assert [0 < price < math.inf for (price,) in estimates] == [True, True]


def test_property_type_model_halves_baseline_error_with_deterministic_holdout(
    spark, sample_dir
):
    result = queries.property_type_model(spark, sample_dir).toPandas()
    assert_valid_holdout_split(result, "actual_type")
    holdout = result[result.held_out]
    train_labels = result.actual_type[~result.held_out].dropna()
    assert result.predicted_type.isin(train_labels).all()
    assert (holdout.predicted_type != holdout.actual_type).sum() <= (
        holdout.actual_type != train_labels.mode()[0]
    ).sum() / 2
    rerun_df = imputation.predict_property_types(
        read_records(spark, sample_dir).repartition(3)
    )
    assert {row.property_id for row in rerun_df.where("held_out").collect()} == set(
        holdout.property_id
    )


@pytest.mark.parametrize(
    "describe",
    [
        lambda type_id: {"square_footage": 500.0 + 40 * type_id},
        lambda type_id: {"zoning": f"Z{type_id}"},
        lambda type_id: {
            "bedrooms": 1.0 + type_id % 12,
            "bathrooms": 1.0 + type_id // 12,
        },
    ],
    ids=["size", "zoning", "rooms"],
)
def test_property_type_model_handles_high_cardinality_labels(spark, describe):
    rng = random.Random(1)
    homes = [
        {
            "property_id": f"p{n}",
            "property_type": f"T{type_id}",
            "lot_size": rng.uniform(1e3, 1e5),
            **describe(type_id),
        }
        for n, type_id in enumerate([*range(120)] * 30)
    ]
    holdout = (
        imputation.predict_property_types(records(spark, *homes))
        .where("held_out")
        .toPandas()
    )
    assert (
        holdout.predicted_type.nunique() > 110
        and (holdout.predicted_type == holdout.actual_type).mean() > 0.95
    )


def test_decision_list_does_not_sort_or_shuffle_frequent_rule_matches(spark):
    features = [[F.col("id") % 7], [F.col("id") % 11]]
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        plan = get_final_plan(
            predict_labels(
                spark.range(500).selectExpr("id * 3 AS id"),
                "id",
                F.col("id") % 7,
                features,
            )
        )
    assert "Sort" not in plan and plan.count("Exchange hashpartitioning") == 1


@pytest.mark.parametrize("max_broadcast_rules", [1, 12, 1000])
def test_decision_list_applies_highest_confidence_rule_even_if_rare(
    spark, max_broadcast_rules
):
    # Zone x has a single label, y is tied with lower confidence than the default rule, and z has no training labels.
    homes = (
        [("w", "a")] * 8
        + [("x", "b")] * 5
        + [("y", "b"), ("y", "c")] * 3
        + [("x", None), ("z", None)]
    )
    df = make_df(
        spark,
        "id int, zone string, kind string",
        [(n, *home) for n, home in enumerate(homes)],
    )
    predictions_df = predict_labels(
        df, "id", F.col("kind"), [[F.col("zone")]], max_broadcast_rules
    )
    assert collect_sorted(predictions_df) == [
        (n, "a" if zone == "w" else "b") for n, (zone, _) in enumerate(homes)
    ]


def test_occupancy_model_meets_auc_threshold_and_is_calibrated(spark, sample_dir):
    result = queries.owner_occupancy_model(spark, sample_dir).toPandas()
    assert_valid_holdout_split(result, "owner_occupied")
    assert result.probability.between(0, 1).all()
    holdout = result[result.held_out]
    is_occupied = holdout.owner_occupied.astype(bool)
    auc = (
        holdout.probability.rank()[is_occupied].mean() - (is_occupied.sum() + 1) / 2
    ) / (~is_occupied).sum()
    assert auc >= 0.75
    assert holdout.probability.mean() == pytest.approx(is_occupied.mean(), abs=0.1)


def test_market_segments_are_compact_and_assign_most_homes_to_nearest_centroid(
    spark, sample_dir
):
    homes = queries.market_segments(spark, sample_dir).toPandas()
    points = np.column_stack(
        [np.log(homes.last_sale_price), np.log(homes.square_footage), homes.year_built]
    )
    points = (points - points.mean(axis=0)) / points.std(axis=0)
    assert set(homes.segment) == set(range(1, 9))
    centroids = np.array(
        [points[homes.segment == segment].mean(axis=0) for segment in range(1, 9)]
    )
    sq_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assigned_sq_distances = sq_distances[np.arange(len(points)), homes.segment - 1]
    assert (assigned_sq_distances <= sq_distances.min(axis=1)).mean() >= 0.95
    assert assigned_sq_distances.sum() <= 0.4 * (points**2).sum()


def test_many_identical_homes_share_one_segment_and_no_segment_is_empty(spark):
    rng = random.Random(9)
    homes = [(rng.uniform(5e4, 9e5), rng.uniform(500, 4000)) for _ in range(100)] + [
        (2e5, 1500.0)
    ] * 2000
    rows = [
        make_sale(n, 2020, price, square_footage=area, year_built=1990)
        for n, (price, area) in enumerate(homes)
    ]
    segments = patterns.assign_market_segments(records(spark, *rows)).toPandas()
    assert set(segments.segment) == set(range(1, 9))
    assert segments.segment[segments.square_footage == 1500].nunique() == 1


def test_feature_set_at_exactly_min_support_is_included(spark):
    features = (
        ['{"b": true, "a": "x", "c": false, "d": 1}'] * 3
        + ['{"rare": true}'] * 2
        + ["{}"] * 55
        + ["[]", None]
    )
    homes_df = records(
        spark,
        *({"property_id": str(n), "features": text} for n, text in enumerate(features)),
    )
    assert collect_sorted(patterns.mine_frequent_feature_sets(homes_df)) == [
        ("a=x", 1, 3, 0.05, 1.0),
        ("a=x | b=true", 2, 3, 0.05, pytest.approx(20)),
        ("b=true", 1, 3, 0.05, 1.0),
    ]
