"""Test edge cases of the dashboard's market reports on synthetic sales."""

import pytest

from parcelstar.plans.market import places, prices, sales, taxes
from tests.building import at_minute, records, collect_sorted, sold


def make_sale(name, date="2020-01-01", price=1000.0, **overrides):
    base_record = {
        "property_id": str(name),
        "state": "QA",
        "zip_code": "00123",
        "square_footage": 1.0,
    }
    return {
        **base_record,
        "last_sale_date": date and sold(date),
        "last_sale_price": price,
        **overrides,
    }


def test_monthly_trend_fills_missing_months_and_expires_sales_from_trailing_year(spark):
    trend_df = sales.compute_monthly_trend(
        records(
            spark,
            make_sale("a", "2020-01-31", 10.0),
            make_sale("b", "2021-02-01", 30.0),
        )
    )
    monthly_metrics = [row[2:] for row in collect_sorted(trend_df)]
    assert monthly_metrics == [
        (1, 10.0, 1, 10.0, None),
        *[(0, None, 1, 10.0, None)] * 11,
        (0, None, 0, None, None),
        (1, 30.0, 1, 30.0, 3.0),
    ]


def test_geography_rollup_keeps_null_group_and_counts_distinct_properties(spark):
    rollup_df = sales.build_geography_rollup(
        records(spark, make_sale("a"), make_sale("a", state=None), make_sale(""))
    )
    assert collect_sorted(
        rollup_df.where("depth < 2"), "depth", "state", "sales", "properties"
    ) == [
        (0, None, 3, 1),
        (1, "QA", 2, 1),
        (1, None, 1, 1),
    ]


def test_top_sales_use_latest_record_per_property_even_with_null_sale_date(spark):
    records_df = records(
        spark,
        make_sale("a"),
        make_sale("a", date=None),
        make_sale("b", price=5.0),
        make_sale("b", fetched_at=at_minute(0)),
    )
    assert collect_sorted(
        prices.get_top_sales(records_df), "property_id", "last_sale_price"
    ) == [("b", 5.0)]


def test_trailing_window_excludes_same_day_and_spans_365_days(spark):
    sale_dates = {
        "a": "2021-03-01",
        "b": "2021-03-01",
        "c": "2022-03-01",
        "d": "2022-03-02",
    }
    comparison_df = prices.compare_to_trailing_sales(
        records(
            spark,
            *(make_sale(property_id, date) for property_id, date in sale_dates.items())
        )
    )
    assert collect_sorted(
        comparison_df, "property_id", "prior_sales", "relative_price"
    ) == [
        ("a", 0, None),
        ("b", 0, None),
        ("c", 2, 1.0),
        ("d", 1, 1.0),
    ]


def test_exactly_eight_times_median_is_not_an_outlier(spark):
    prices_per_sqft = [1.0, 10.0, 80.0, 80.0, 80.0, 640.0, 641.0]
    outliers_df = prices.find_price_outliers(
        records(
            spark,
            *(make_sale(i, price=price) for i, price in enumerate(prices_per_sqft))
        )
    )
    assert collect_sorted(outliers_df, "rate", "direction", "peers") == [
        (1.0, "low", 7),
        (641.0, "high", 7),
    ]


def test_assessment_ratio_uses_latest_valid_assessment_as_of_sale_year(spark):
    values_by_year = {
        "2018": 100.0,
        "2019": 500.0,
        "2020": 0.0,
        "FY2020": 700.0,
        "2021": 900.0,
    }
    assessed_sale = make_sale(
        "a",
        tax_assessment={
            year: {"value": value} for year, value in values_by_year.items()
        },
    )
    assert collect_sorted(
        taxes.compute_assessment_ratios(records(spark, assessed_sale, make_sale("b"))),
        "sales",
        "median_ratio",
    ) == [(1, 0.5)]


def test_dense_cells_connect_diagonally_and_across_equator_and_prime_meridian(spark):
    cells = [(-1, 0), (0, -1), (1, -2), (1, 1)]
    rows = [
        make_sale(cell, latitude=(cell[0] + 0.5) / 64, longitude=(cell[1] + 0.5) / 64)
        for cell in cells
    ]
    areas_df = places.find_dense_areas(records(spark, *rows), min_properties=1)
    assert collect_sorted(areas_df, "area_y", "area_x", "area_cells") == [
        *[(-1, 0, 3)] * 3,
        (1, 1, 1),
    ]


def test_comparables_are_nearby_market_sales_of_same_type_excluding_subject(spark):
    shared_fields = {"latitude": 40.0, "longitude": -100.0, "property_type": "Condo"}
    records_df = records(
        spark,
        make_sale("subject", **shared_fields),
        make_sale("older", "2001-01-01", **shared_fields),
        make_sale("newer", "2002-01-01", **shared_fields),
        make_sale("token", price=1.0, **shared_fields),
        make_sale("land", **{**shared_fields, "property_type": "Land"}),
        make_sale("north", **{**shared_fields, "latitude": 40.008}),
        make_sale("too far", **{**shared_fields, "latitude": 40.01}),
    )
    comps_df = places.find_comparable_sales(records_df).where("property_id = 'subject'")
    assert collect_sorted(comps_df, "comp_rank", "comp_property_id", "distance_m") == [
        (1, "newer", 0),
        (2, "older", 0),
        (3, "north", pytest.approx(890, abs=1)),
    ]
