"""Test streaming jobs across restarts, crashes and late-arriving data, using synthetic records."""

from functools import partial

import pytest

from parcelstar.model import FACTS, FULL_STAR, OWNERS
from parcelstar.schemas import DELETE_REQUEST_SCHEMA
from parcelstar.sources.store import TableStore
from parcelstar.streaming import deletes, health, sales, stars
from parcelstar.streaming.landing import Landing
from tests.building import (
    day,
    make_df,
    at_minute,
    records,
    responses,
    collect_sorted,
    shuffle_counter,
    sold,
    make_staged_tables,
)


@pytest.fixture
def deliver(spark, store, tmp_path, monkeypatch):
    """Return a function that writes a batch to the landing folder and runs a job.

    With ``crash``, the job first fails right after its commit and is then restarted, so the batch is replayed.
    """
    landing = Landing(str(tmp_path / "landing"))
    original_commit = TableStore.commit

    def commit_then_fail(*args, **kwargs):
        original_commit(*args, **kwargs)
        raise RuntimeError("power cut")

    def run_job(job, batch_df, crash=False):
        landing.deliver(batch_df)
        if crash:
            with monkeypatch.context() as patch, pytest.raises(
                Exception, match="power cut"
            ):
                patch.setattr(TableStore, "commit", commit_then_fail)
                job(landing, TableStore(spark, store.root))
        job(landing, TableStore(spark, store.root))
        return TableStore(spark, store.root)

    return run_job


def make_observation(record_no, owner_name="A", year=2020, snapshot=0, **overrides):
    sale = {
        "property_id": "p",
        "last_sale_date": sold(f"{year}-01-01"),
        "last_sale_price": 5.0,
    }
    return {
        "record_no": record_no,
        "snapshot_date": day(snapshot),
        "names": [owner_name],
        **sale,
        **overrides,
    }


def test_refresh_star_uses_latest_snapshot_merges_late_records_and_ignores_older_snapshots(
    spark, deliver
):
    deliver(stars.refresh_star, records(spark, make_observation(1, "Old")))
    deliver(
        stars.refresh_star,
        records(
            spark, make_observation(5, "B", snapshot=1), make_observation(6, "Old")
        ),
    )
    output = deliver(
        stars.refresh_star,
        records(spark, make_observation(3, "Late", snapshot=1)),
        crash=True,
    )
    assert collect_sorted(output.read(OWNERS.name), "owner_id", "owner_name") == [
        (1, "Late"),
        (2, "B"),
    ]
    assert collect_sorted(output.read(FACTS.name), "record_no", "owner_id") == [
        (3, 1),
        (5, 2),
    ]
    assert all(table.name in output for table in FULL_STAR.tables)
    assert (
        deliver(stars.refresh_star, records(spark, make_observation(9, "Old"))).tables
        == output.tables
    )


def test_append_to_star_preserves_surrogate_keys_and_recovers_from_crash(
    spark, deliver
):
    deliver(
        stars.append_to_star,
        records(spark, make_observation(7, "A"), make_observation(8, None)),
    )
    next_batch_df = records(
        spark,
        make_observation(1, "B"),
        make_observation(2, None),
        make_observation(3, "Undated", last_sale_date=None),
    )
    output = deliver(stars.append_to_star, next_batch_df, crash=True)
    assert collect_sorted(output.read(OWNERS.name), "owner_id", "owner_name") == [
        (1, "A"),
        (2, None),
        (3, "B"),
    ]
    assert collect_sorted(output.read(FACTS.name), "record_no", "owner_id") == [
        (1, 3),
        (2, 2),
        (7, 1),
        (8, 2),
    ]


@pytest.mark.parametrize("job", [stars.append_to_star, sales.raise_sale_alerts])
def test_small_batch_does_not_shuffle_stored_tables(spark, deliver, job):
    existing_rows = [
        make_observation(
            n, f"Owner {n}", property_id=f"p{n}", formatted_address=f"{n} Main St"
        )
        for n in range(5000)
    ]
    deliver(job, records(spark, *existing_rows))
    with shuffle_counter(spark) as shuffle_metrics:
        deliver(
            job, records(spark, make_observation(5000, year=2024, property_id="p1"))
        )
    assert shuffle_metrics.rows < 100


def test_incremental_delete_request_does_not_shuffle_existing_tombstones(
    spark, deliver
):
    fact_keys_df = spark.range(5000).selectExpr(
        "id AS fact_id", "'owner_id' AS key_column", "least(id, 1) AS key"
    )
    job = partial(deletes.track_tombstones, memberships=fact_keys_df)
    deliver(
        job, make_df(spark, DELETE_REQUEST_SCHEMA, [{"request_id": 1, "owner_id": 1}])
    )
    with shuffle_counter(spark) as shuffle_metrics:
        output = deliver(
            job,
            make_df(spark, DELETE_REQUEST_SCHEMA, [{"request_id": 2, "owner_id": 0}]),
        )
    assert (
        shuffle_metrics.rows < 100 and deletes.tombstones(output).read().count() == 5000
    )


def test_sales_are_deduplicated_across_restarts(spark, deliver):
    deliver(
        sales.pass_on_distinct_sales,
        records(spark, make_observation(1), make_observation(2)),
    )
    reformatted_duplicate = make_observation(
        3, last_sale_date="2020-01-01T01:00:00.0+01:00"
    )
    price_correction = make_observation(4, last_sale_price=6.0)
    deliver(
        sales.pass_on_distinct_sales,
        records(spark, reformatted_duplicate, price_correction),
        crash=True,
    )
    output = deliver(
        sales.pass_on_distinct_sales,
        records(spark, {**price_correction, "record_no": 5}),
    )
    assert collect_sorted(output.read(sales.DISTINCT_SALES), "last_sale_price") == [
        (5.0,),
        (6.0,),
    ]


def test_alerts_only_on_sale_newer_than_all_previous_sales(spark, deliver):
    deliver(
        sales.raise_sale_alerts,
        records(spark, make_observation(1, year=2010), make_observation(2, year=2015)),
    )
    next_batch = [
        make_observation(3, year=2010),
        make_observation(4, year=2015),
        make_observation(5, year=2016),
        make_observation(6, property_id="new"),
    ]
    alerts_df = deliver(
        sales.raise_sale_alerts, records(spark, *next_batch), crash=True
    ).read(sales.ALERTS)
    assert collect_sorted(
        alerts_df.selectExpr("record_no", "year(previous_sale_time)")
    ) == [(2, 2010), (5, 2015)]


def test_fetch_health_counts_late_responses_and_ignores_duplicates(spark, deliver):
    first_response = {"response_id": 1, "body": [], "latency_ms": 10}
    deliver(
        health.watch_fetch_health,
        responses(
            spark, first_response, {"response_id": 2, "fetched_at": at_minute(9000)}
        ),
    )
    late_response = {
        "response_id": 3,
        "fetched_at": at_minute(15),
        "status_code": 429,
        "latency_ms": 30,
    }
    deliver(
        health.watch_fetch_health,
        responses(spark, first_response, late_response),
        crash=True,
    )
    windows_df = health.read_fetch_health(
        deliver(health.watch_fetch_health, responses(spark, late_response))
    )
    assert [row[2:] for row in collect_sorted(windows_df)] == [
        (1, 0, 0, 10.0, 10),
        *[(2, 1, 1, 20.0, 30)] * 3,
        (1, 1, 1, 30.0, 30),
        *[(1, 1, 0, None, None)] * 4,
    ]


def test_late_delete_request_with_earlier_timestamp_replaces_tombstone(spark, deliver):
    facts = [
        {"fact_id": 1, "owner_id": 1},
        {"fact_id": 2, "owner_id": 99},
        {"fact_id": 3},
    ]
    fact_keys_df = deletes.unpivot_fact_foreign_keys(
        make_staged_tables(spark, owners_dim=[{"owner_id": 1}], fact_table=facts)
    )
    job = partial(deletes.track_tombstones, memberships=fact_keys_df)

    def make_request(request_id, minute, owner_id):
        return {
            "request_id": request_id,
            "requested_at": at_minute(minute),
            "owner_id": owner_id,
        }

    deliver(
        job,
        make_df(
            spark,
            DELETE_REQUEST_SCHEMA,
            [make_request(1, 50, 1), make_request(2, 50, 99), make_request(3, 0, None)],
        ),
    )
    output = deliver(
        job,
        make_df(
            spark,
            DELETE_REQUEST_SCHEMA,
            [make_request(4, 10, 1), make_request(5, 10, 1)],
        ),
        crash=True,
    )
    assert collect_sorted(
        deletes.tombstones(output).read(), "fact_id", "request_id"
    ) == [(1, 4)]
