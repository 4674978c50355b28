"""Test history tables and incremental loads on synthetic records."""

import random

import pytest

from parcelstar.model import OWNERS
from parcelstar.plans.history import incremental, timelines
from parcelstar.session import MAX_GROUP_ROWS_SETTING
from parcelstar.sources.store import TableStore
from tests.building import (
    day,
    make_df,
    at_minute,
    records,
    collect_sorted,
    settings,
    shuffle_counter,
    sold,
)


def test_returning_owner_starts_new_ownership_period(spark):
    owner_lists = [["A"], ["A", "B"], ["Unknown"], ["A"], ["B"], [], ["A"]]
    periods_df = timelines.ownership_periods(
        records(spark, *({"property_id": "p", "names": names} for names in owner_lists))
    )
    assert collect_sorted(
        periods_df, "version_no", "owner_name", "sightings", "is_current"
    ) == [
        (1, "A", 3, False),
        (2, "B", 1, False),
        (3, "A", 1, True),
    ]
    starts, ends = zip(*collect_sorted(periods_df, "valid_from", "valid_to"))
    assert ends == (*starts[1:], None)


def test_splitting_skewed_key_preserves_histories(spark):
    rng = random.Random(7)
    rows = [
        {
            "property_id": rng.choice(["hot", f"p{rng.randrange(50)}"]),
            "fetched_at": at_minute(rng.randrange(3)),
            "names": rng.choices(["A", "B"], [9, 1]),
            "last_sale_date": sold(
                f"{rng.randrange(1900, 2020)}-01-0{rng.randrange(1, 4)}"
            ),
            "last_sale_price": rng.choice([None, 0.0, 5000.0, 7000.0]),
        }
        for _ in range(600)
    ]
    skewed_df = records(spark, *rows)
    for build_history in (timelines.ownership_periods, timelines.sale_history):
        expected = collect_sorted(build_history(skewed_df))
        with settings(
            spark,
            {
                MAX_GROUP_ROWS_SETTING: 40,
                "spark.sql.adaptive.coalescePartitions.enabled": False,
            },
        ):
            assert collect_sorted(build_history(skewed_df)) == expected


def test_diff_snapshots_compares_to_previous_available_snapshot(spark):
    snapshots_df = records(
        spark,
        {
            "snapshot_date": day(0),
            "property_id": "same",
            "last_sale_date": "2020-01-01T05:00:00.0+05:00",
        },
        {"snapshot_date": day(0), "property_id": "sold", "names": ["A"]},
        {
            "snapshot_date": day(3),
            "property_id": "same",
            "last_sale_date": sold("2020-01-01"),
        },
        {
            "snapshot_date": day(3),
            "property_id": "sold",
            "names": ["B"],
            "last_sale_price": 1.0,
        },
        {"snapshot_date": day(4)},
        {"snapshot_date": day(5), "property_id": "same"},
    )
    assert collect_sorted(timelines.diff_snapshots(snapshots_df)) == [
        (day(3), "sold", "changed", "last_sale_price,owner_name", 1, 3),
        (day(4), "same", "removed", None, 2, None),
        (day(4), "sold", "removed", None, 3, None),
        (day(5), "same", "added", None, None, 5),
    ]


def test_upsert_is_idempotent_and_late_records_do_not_overwrite_newer_ones(
    spark, store
):
    initial_df = records(
        spark,
        {"property_id": "p", "fetched_at": at_minute(9), "snapshot_date": day(1)},
        {"property_id": ""},
    )
    late_df = records(
        spark,
        {"record_no": 5, "property_id": "p", "last_sale_price": 1.0},
        {"record_no": 6},
    )
    for batch_id, batch_df in [
        (7, initial_df),
        (1, late_df),
        (1, late_df),
        (7, initial_df),
    ]:
        incremental.upsert_properties(TableStore(spark, store.root), batch_df, batch_id)
    store = TableStore(spark, store.root)
    columns = ["record_no", "last_sale_price", "first_snapshot", "sightings"]
    assert collect_sorted(incremental.current_properties(store).read(), *columns) == [
        (0, None, day(0), 2)
    ]
    assert collect_sorted(
        store.read(incremental.UNIDENTIFIED_RECORDS), "record_no"
    ) == [(1,), (6,)]


def test_sales_summary_retracts_old_values_and_drops_empty_groups(spark, store):
    def apply_batch(batch_id, *sales):
        rows = [
            {
                "property_id": property_id,
                "last_sale_date": date and sold(date),
                "last_sale_price": price,
            }
            for property_id, date, price in sales
        ]
        batch_df = records(
            spark, *({**row, "fetched_at": at_minute(batch_id)} for row in rows)
        )
        incremental.update_sales_summary(store, batch_df, batch_id)
        return collect_sorted(store.read(incremental.SALES_SUMMARY).drop("state"))

    assert apply_batch(
        0, ("a", "2020-01-01", 9.0), ("b", "2020-05-01", 4.0), ("c", "2019-01-01", 0.0)
    ) == [
        (2019, 1, 0, 0.0, None),
        (2020, 2, 2, 13.0, 9.0),
    ]
    assert apply_batch(1, ("a", "2024-01-01", 7.0), ("c", None, 3.0)) == [
        (2020, 1, 1, 4.0, 4.0),
        (2024, 1, 1, 7.0, 7.0),
    ]


@pytest.mark.parametrize(
    "job", [incremental.upsert_properties, incremental.update_sales_summary]
)
def test_small_batch_does_not_shuffle_or_rewrite_existing_rows(spark, store, job):
    sales = [
        {"property_id": f"p{i}", "last_sale_date": sold("2020-01-01")}
        for i in range(5000)
    ]
    job(store, records(spark, *sales), 0)
    with shuffle_counter(spark) as shuffle_metrics:
        job(store, records(spark, *sales[:3]), 1)
    assert shuffle_metrics.rows < 100
    assert all(
        incremental.SALES_SUMMARY in folder.split("/")[-1]
        for folder in store.superseded_folders()
    )


def test_append_new_owners_adds_no_rows_on_rerun(spark, store):
    schema = "owner_id bigint, owner_name string, owner_occupied string"
    existing_df = make_df(spark, schema, [(8, "", "0.0"), (3, None, "0.0")])
    incoming_df = records(
        spark,
        *(
            {"names": names, "last_sale_date": sold("2020-01-01")}
            for names in (["Z"], [], ["A"])
        ),
    )
    incremental.append_new_owners(store, existing_df, incoming_df)
    assert collect_sorted(
        incremental.read_owner_usage(store).drop("owner_occupied")
    ) == [
        (3, "", False, 1),
        (8, "", False, 0),
        (9, "Z", True, 1),
        (10, "A", True, 1),
    ]
    incremental.append_new_owners(store, store.read(OWNERS.name), incoming_df)
    assert collect_sorted(store.read(OWNERS.name), "owner_id", "is_new") == [
        (owner_id, False) for owner_id in (3, 8, 9, 10)
    ]
