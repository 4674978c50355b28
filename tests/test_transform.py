"""Test cleaning and star schema construction on synthetic edge-case records."""

import json

import pytest

from parcelstar.model import COMPACT_STAR, DATES, FACTS, FULL_STAR, OWNERS
from parcelstar.plans.transform import stars
from parcelstar.plans.transform.cleaning import clean, fill_defaults, flatten
from parcelstar.sources.json_files import read_record_arrays
from tests.building import day, make_df, records, collect_sorted, sold

EDGE_CASE_RECORDS = [
    {
        "id": "a",
        "zipCode": "00123",
        "lastSaleDate": sold("2020-08-04"),
        "ownerOccupied": True,
        "owner": {"names": ["Owner One", "Owner Two"]},
        "features": {"garage": True, "floorCount": 2},
        "taxAssessment": {"2021": {"value": 100}, "2023": {"value": 300}},
    },
    {"id": "b", "owner": {"names": ["Owner Three"]}},
    {
        "id": "c",
        "lastSaleDate": sold("2019-01-02"),
        "owner": {"names": []},
        "features": {"floorCount": 2, "garage": True},
        "taxAssessment": {"2021": {"land": 1}, "2022": "bad", "2023": {"value": 7}},
    },
    {
        "id": "d",
        "lastSaleDate": sold("2020-08-04"),
        "owner": {"names": [""]},
        "features": None,
    },
    {
        "id": "e",
        "lastSaleDate": "2020-12-31T23:30:00.000-05:00",
        "owner": {},
        "taxAssessment": "bad",
    },
    {"id": "a", "lastSaleDate": "2020-08-04T09:00:00.123456Z", "features": {}},
    {"id": "f", "lastSaleDate": sold("2020-02-30")},
    {"id": "g", "lastSaleDate": "2020-08-04T00:00:00Z"},
]


@pytest.fixture(scope="module")
def edge_records(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("edge") / "records.json"
    path.write_text(json.dumps(EDGE_CASE_RECORDS))
    return read_record_arrays(spark, str(path)).checkpoint()


@pytest.fixture(scope="module")
def full_star(edge_records):
    return stars.build_star(clean(edge_records))


def test_full_star_assigns_surrogate_keys_in_first_seen_order(full_star):
    assert collect_sorted(
        full_star[FACTS.name], "fact_id", *FULL_STAR.foreign_keys, "tax_assessment_2023"
    ) == [
        (0, 1, 1, 1, 1, 1, 300.0),
        (2, 2, 2, 1, 2, 1, 7.0),
        (3, 1, 3, 2, 2, 1, None),
        (4, 3, 2, 2, 2, 1, None),
        (5, 4, 2, 3, 2, 1, None),
    ]


@pytest.mark.parametrize(
    "dimension", FULL_STAR.dimensions, ids=lambda dimension: dimension.label
)
def test_store_dimension_assigns_same_keys_as_full_star(
    edge_records, full_star, store, dimension
):
    stars.store_dimension(clean(edge_records), dimension, store)
    assert collect_sorted(store.read(f"{dimension.name}_keys")) == collect_sorted(
        full_star[FACTS.name], "record_no", dimension.key
    )


def test_denormalized_star_matches_cleaned_records(edge_records, full_star):
    cleaned_df = clean(edge_records).withColumnRenamed("sale_time", "last_sale_date")
    attributes = [
        name
        for table in FULL_STAR.dimensions
        for name in table.attributes
        if name in cleaned_df.columns
    ]
    joined_df = stars.with_dimension_attributes(full_star, FULL_STAR, attributes)
    assert collect_sorted(joined_df, "record_no", *attributes) == collect_sorted(
        cleaned_df, "record_no", *attributes
    )


def test_undated_records_share_one_date_key_in_compact_star(edge_records):
    tables = stars.build_star(clean(edge_records, keep_undated=True), COMPACT_STAR)
    assert [
        row[1] for row in collect_sorted(tables["fact_table"], "fact_id", "date_id")
    ] == [1, 2, 3, 1, 4, 5, 2, 2]
    assert collect_sorted(tables[DATES.name].where("date_id = 2")) == [
        (None, None, None, None, None, 2)
    ]


def test_fill_defaults_replaces_only_nulls(spark):
    df = make_df(
        spark,
        "county string, bedrooms double, owner_name string",
        [(None, None, None), ("", -1.0, " ")],
    )
    assert collect_sorted(fill_defaults(df)) == [
        ("", -1.0, " "),
        ("Not available", 0.0, None),
    ]


def test_flatten_accepts_custom_tax_years(spark):
    records_df = records(
        spark, {"property_taxes": {"2024": {"total": 0.0}, "FY2019": {"total": 5.0}}}
    )
    assert collect_sorted(
        flatten(records_df, [2019, 2024]), "property_taxes_2019", "property_taxes_2024"
    ) == [(None, 0.0)]


def test_single_day_backfill_preserves_other_partitions(spark, store):
    def make_snapshots(*owners_by_day):
        sale = {"last_sale_date": sold("2020-01-01")}
        return records(
            spark,
            *(
                {**sale, "snapshot_date": day(n), "names": [name]}
                for n, name in owners_by_day
            ),
        )

    stars.backfill(make_snapshots((0, "A"), (1, "B"), (1, "A"), (0, "B")), store)
    first_day_partitions = {
        name: files.parts[str(day(0))] for name, files in store.tables.items()
    }
    stars.backfill(make_snapshots((0, "X"), (1, "C")), store, [day(1)])
    assert collect_sorted(
        store.read(OWNERS.name), "snapshot_date", "owner_id", "owner_name"
    ) == [
        (day(0), 1, "A"),
        (day(0), 2, "B"),
        (day(1), 1, "C"),
    ]
    assert {
        name: files.parts[str(day(0))] for name, files in store.tables.items()
    } == first_day_partitions


def test_hashed_ids_are_unique_and_independent_of_unrelated_records(spark):
    def get_hashed_ids(*source_ids):
        hashed_df = stars.with_hashed_id(
            records(spark, *({"property_id": source_id} for source_id in source_ids))
        )
        return [row[1] for row in collect_sorted(hashed_df, "record_no", "record_id")]

    all_ids = get_hashed_ids("x", "a", None, "a", "")
    assert len(set(all_ids)) == 5
    assert get_hashed_ids("a", "a") == [all_ids[1], all_ids[3]]


def test_hash_collisions_fall_back_to_negative_ids(spark):
    hashed_df = stars.with_hashed_id(
        records(spark, *({"property_id": str(n)} for n in range(200))), hex_digits=1
    )
    assert collect_sorted(hashed_df, "record_id") == list(zip(range(-184, 16)))
