"""Test sketch estimates against exact results from DuckDB."""

import numpy as np
import pytest

from parcelstar.plain_sql import prepend_dependency_ctes
from parcelstar.plans.sketches import estimates, queries
from parcelstar.plans.transform.cleaning import clean
from tests.building import day, records, collect_sorted, sold
from tests.comparing import run_sql


@pytest.fixture(scope="module")
def exact(sample_dir):
    def run_query(dependencies, statement):
        rows = run_sql(
            prepend_dependency_ctes(f"-- uses: {dependencies}\n{statement}"), sample_dir
        ).to_pylist()
        return [tuple(row.values()) for row in rows]

    return run_query


def approx_count(count):
    return pytest.approx(count, rel=0.05, abs=2)


def test_approx_dimension_sizes_are_within_tolerance(spark, sample_dir, exact):
    exact_sizes = exact(
        "keyed_records",
        """SELECT replace(dimension, '_id', ''), snapshot_date, count(*), count(DISTINCT member)
        FROM keyed_records UNPIVOT (member FOR dimension IN (date_id, owner_id, features_id, location_id, legal_id))
        GROUP BY dimension, ROLLUP (snapshot_date)""",
    )
    actual = {
        row[:2]: row[2:]
        for row in queries.approx_dimension_sizes(spark, sample_dir).collect()
    }
    assert actual == {
        (dimension, date): (count, approx_count(members))
        for dimension, date, count, members in exact_sizes
    }


def test_members_differing_only_in_null_position_count_as_distinct(spark):
    rows = [
        {"last_sale_date": sold("2020-01-01"), column: "x"}
        for column in ("city", "state", "zip_code")
    ]
    sizes_df = estimates.estimate_dimension_sizes(clean(records(spark, *rows)))
    assert collect_sorted(
        sizes_df.where("dimension = 'location'"), "approx_members"
    ) == [(3,), (3,)]


def test_approx_price_quantiles_are_within_rank_error_bounds(spark, sample_dir, exact):
    groups = exact(
        "dated_records",
        "SELECT state, coalesce(property_type, 'Unknown'), list(price) FROM dated_records WHERE price > 0 GROUP BY ALL",
    )
    actual = {
        row[:2]: row
        for row in queries.approx_price_quantiles(spark, sample_dir).collect()
    }
    assert len(actual) == len(groups)
    for state, property_type, prices in groups:
        row, prices = actual[state, property_type], np.array(prices)
        assert row.sales == len(prices)
        for probability, value in zip((0.1, 0.5, 0.9, 0.99), row[3:]):
            assert value in prices
            assert (prices < value).sum() <= (probability + 0.005) * row.sales + 1
            assert (prices <= value).sum() >= (probability - 0.005) * row.sales - 1


def test_finds_frequent_values_when_cardinality_far_exceeds_sketch_capacity(spark):
    df = spark.range(300_000, numPartitions=6).selectExpr(
        "CASE WHEN id % 3 = 0 THEN 'hot' WHEN id % 1500 IN (1, 2, 4) THEN '' WHEN id % 1500 = 5 THEN 'rare' "
        "ELSE string(id) END AS zip_code",
        "string(NULL) AS subdivision",
        "string(id) AS legal_description",
        "struct(array(if(id < 600, 'early', string(id))) AS names) AS owner",
    )
    assert collect_sorted(estimates.estimate_frequent_values(df)) == [
        ("owner_name", "early", pytest.approx(600, abs=300)),
        ("zip_code", "", pytest.approx(600, abs=300)),
        ("zip_code", "hot", pytest.approx(100_000, abs=300)),
    ]


def test_approx_frequent_values_respect_frequency_bounds_on_sample(
    spark, sample_dir, exact
):
    frequencies = exact(
        "parsed_records",
        """SELECT field, content, count(*) / (SELECT count(*) FROM parsed_records)
        FROM parsed_records UNPIVOT (content FOR field IN (zip_code, subdivision, legal_description, owner_name))
        GROUP BY field, content""",
    )
    actual = {
        row[:2] for row in queries.approx_frequent_values(spark, sample_dir).collect()
    }
    assert (
        {row[:2] for row in frequencies if row[2] >= 0.002}
        <= actual
        <= {row[:2] for row in frequencies if row[2] >= 0.001}
    )


def test_approx_snapshot_coverage_is_within_tolerance(spark, sample_dir, exact):
    observations = exact(
        "parsed_records", "SELECT snapshot_date, property_id FROM parsed_records"
    )
    actual = queries.approx_snapshot_coverage(spark, sample_dir).collect()
    assert sum(row.record_count for row in actual) == len(observations)
    for row in actual:
        for days, estimate in zip((1, 7, 10_000), row[2:]):
            ids_in_window = {
                property_id
                for date, property_id in observations
                if property_id and 0 <= (row.snapshot_date - date).days < days
            }
            assert estimate == approx_count(len(ids_in_window))


def test_stored_sketches_estimate_distinct_properties_for_any_date_range(spark, store):
    for day_offset, ids in [(0, "abc"), (1, "vwxyz"), (2, ["", None]), (1, "cd")]:
        snapshot_df = records(
            spark,
            *(
                {"snapshot_date": day(day_offset), "property_id": property_id}
                for property_id in ids
            ),
        )
        estimates.store_coverage_sketches(store, snapshot_df)
    assert [
        estimates.estimate_distinct_properties(store, day(start), day(9))
        for start in range(4)
    ] == [4, 2, 0, 0]
