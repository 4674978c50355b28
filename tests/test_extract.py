"""Test ingestion and auditing of API responses. Response bodies are synthetic and some are deliberately malformed."""

import pytest

from parcelstar.plans.extract import audits
from parcelstar.plans.transform.cleaning import flatten
from tests.building import day, records, responses, collect_sorted


def test_daily_summary_zero_fills_days_without_runs(spark):
    response = {"response_id": 0, "body": [{}, 0, {}]}
    responses_df = responses(
        spark, response, response, {"snapshot_date": day(2), "status_code": None}
    )
    assert collect_sorted(audits.summarize_daily_runs(responses_df)) == [
        (day(0), 1, 0, 0, 0, 1, 2, 2, 1),
        (day(1), 0, 0, 0, 0, 0, 0, 0, 0),
        (day(2), 1, 1, 0, 0, 0, 2, 0, 0),
    ]


def test_record_arriving_after_newer_snapshot_counts_as_late(spark):
    records_df = records(
        spark, *({"snapshot_date": day(offset)} for offset in (0, 2, 0, 1, 2, 0))
    )
    audit_df = audits.audit_snapshot_quality(records_df)
    assert collect_sorted(audit_df, "snapshot_date", "late") == [
        (day(0), 2),
        (day(1), 1),
        (day(2), 0),
    ]
