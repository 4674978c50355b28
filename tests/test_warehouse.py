"""Tests for warehouse loading, publishing and maintenance, using synthetic rows with known data quality issues."""

import datetime as dt
import json

import pytest

from parcelstar.model import DATES, FACTS, FULL_STAR, LOCATIONS, OWNERS
from parcelstar.plans.transform.cleaning import profile_cleaning
from parcelstar.plans.warehouse import checks, maintenance, queries
from parcelstar.plans.warehouse.consolidation import consolidate
from parcelstar.schemas import CSV_FILE_SCHEMA, DELETE_REQUEST_SCHEMA
from tests.building import day, make_df, records, collect_sorted, make_staged_tables

LONG_NAME = "Zoë 😀 " * 9000


@pytest.fixture(scope="module")
def lines(spark):
    return make_staged_tables(
        spark,
        owners_dim=[
            {"owner_id": 1, "owner_name": LONG_NAME, "owner_occupied": "1.0"},
            {"owner_id": 2, "owner_name": "Bad flag", "owner_occupied": "yes"},
            {"owner_id": 2, "owner_name": "Too late", "owner_occupied": "0.0"},
            {"owner_id": None, "owner_occupied": "yes"},
            {"owner_id": 3, "owner_name": "Not available", "owner_occupied": " "},
            {"owner_id": 4, "owner_name": "", "owner_occupied": None},
        ],
        location_dim=[
            {"location_id": 1, "county": "c" * 300},
            {"location_id": 2, "county": "c" * 301},
        ],
        date_dim=[
            {"date_id": 1, "last_sale_date": "2020-08-04 09:00:00+00:00"},
            {"date_id": 2},
        ],
        fact_table=[
            {
                "fact_id": 10,
                "owner_id": 1,
                "location_id": 1,
                "date_id": 1,
                "last_sale_price": "0.30000000000000004",
            },
            {"fact_id": 11, "owner_id": 2},
            {"fact_id": 12, "owner_id": 99, "bedrooms": "3 bd"},
            {"fact_id": 13},
            {"fact_id": 13},
            {"fact_id": 14, "owner_id": 4, "date_id": 1},
        ],
    )


def test_denormalize_counts_null_and_orphaned_foreign_keys_as_unresolved(lines):
    denormalized_df = maintenance.denormalize(
        maintenance.deduplicate_by_primary_key(lines, FULL_STAR.tables), FULL_STAR
    )
    assert collect_sorted(
        denormalized_df,
        "fact_id",
        "owner_name",
        "owner_occupied",
        "bedrooms",
        "last_sale_date",
        "unresolved",
    ) == [
        (10, LONG_NAME, 1.0, None, dt.date(2020, 8, 4), 2),
        (11, "Bad flag", None, None, None, 4),
        (12, None, None, None, None, 5),
        (13, None, None, None, None, 5),
        (14, None, None, None, dt.date(2020, 8, 4), 3),
    ]


def test_csv_audit_counts_records_not_physical_lines(spark):
    csv_contents = ['\N{BYTE ORDER MARK}"a",b\r\n\r\n1\n"x\ny",2\n1,2,\n', "A,B", ""]
    files_df = make_df(
        spark,
        CSV_FILE_SCHEMA,
        [(index, "t", content) for index, content in enumerate(csv_contents)],
    )
    assert collect_sorted(checks.audit_csv_files(files_df, {"t": ["a", "b"]})) == [
        (0, "t", True, 3, 1, 1, 1),
        (1, "t", False, 0, 0, 0, 0),
        (2, "t", False, 0, 0, 0, 0),
    ]


def test_key_checks_report_primary_and_foreign_key_violations(lines):
    assert collect_sorted(checks.primary_key_faults(lines, FULL_STAR)) == [
        ("fact_table", 13, 2, 4, 5, 1),
        ("owners_dim", 2, 2, 2, 3, 2),
        ("owners_dim", None, 1, 4, 4, 1),
    ]
    assert collect_sorted(checks.find_foreign_key_violations(lines, FULL_STAR)) == [
        (3, 12, "owner_id", 99)
    ]


def test_delete_members_cascades_to_facts_and_ignores_unknown_members(spark, lines):
    requests_df = make_df(
        spark,
        DELETE_REQUEST_SCHEMA,
        [{"owner_id": 1}, {"owner_id": 99}, {"owner_id": 1}, {}],
    )
    tables_after_delete = maintenance.delete_members(
        maintenance.deduplicate_by_primary_key(lines, FULL_STAR.tables),
        FULL_STAR,
        requests_df,
    )
    assert collect_sorted(tables_after_delete[FACTS.name], "fact_id") == [
        (11,),
        (12,),
        (13,),
        (14,),
    ]
    assert collect_sorted(tables_after_delete[OWNERS.name], "owner_id") == [
        (2,),
        (3,),
        (4,),
    ]
    assert tables_after_delete[LOCATIONS.name].count() == 2
    assert collect_sorted(
        maintenance.delete_members(tables_after_delete, FULL_STAR, requests_df)[
            FACTS.name
        ]
    ) == collect_sorted(tables_after_delete[FACTS.name])


def test_merge_members_remaps_fact_foreign_keys_and_leaves_no_duplicates(lines):
    lines = maintenance.deduplicate_by_primary_key(lines, FULL_STAR.dimensions)
    key_mapping_df = maintenance.find_duplicate_members(lines, FULL_STAR)
    assert collect_sorted(
        maintenance.count_moved_facts(lines[FACTS.name], FULL_STAR, key_mapping_df)
    ) == [("owner_id", 4, 3, 1)]
    merged_tables = maintenance.merge_members(lines, FULL_STAR, key_mapping_df)
    assert [
        row[1]
        for row in collect_sorted(merged_tables[FACTS.name], "line_no", "owner_id")
    ] == [1, 2, 99, None, None, 3]
    assert maintenance.find_duplicate_members(merged_tables, FULL_STAR).isEmpty()


def test_left_join_returns_one_row_for_date_without_facts(lines):
    joined_df = maintenance.left_join_dates_to_facts(
        lines[DATES.name], lines[FACTS.name]
    )
    assert collect_sorted(joined_df, "date_id", "fact_id") == [
        (1, 10),
        (1, 14),
        (2, None),
    ]
