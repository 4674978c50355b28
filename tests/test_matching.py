"""Test entity resolution and deed parsing. All names and deeds are synthetic, and the typos are deliberate."""

import json
import unicodedata

import pytest

from parcelstar.plans.matching import deeds, identity, owners, parties, queries
from tests.building import evaluate, make_df, records, collect_sorted


def test_normalize_name_standardizes_formatting_and_preserves_content(spark):
    expected = {
        "  ZOË  o'Núñez ": "zoe onunez",
        unicodedata.normalize("NFD", "O'Núñez, Zoë"): "zoe onunez",
        "Elmvale Homes, Inc.": "elmvale homes inc",
        "Elmvale Homes Incorporated": "elmvale homes inc",
        "Elm&Sons L.L.C.": "elm and sons llc",
        "Tor Velzan, Jr.": "tor velzan jr",
        "Unknown": None,
        "---": None,
    }
    assert evaluate(spark, parties.normalize_name("text"), expected) == expected


def test_fuzzy_name_matches_require_supporting_evidence(spark):
    ownership_records = [
        ("p1", "1", ["Istelo E Brumar"]),
        ("p1", "1", ["Isthelo E Brumar"]),
        ("p2", "2", ["ISTHELO E BRUMAR"]),
        ("p2", "2", ["Isthelo E Brumar"]),
        *[(f"q{i}", "1", ["Kelvud Rentals LP"]) for i in range(3)],
        ("q9", "1", ["Kelvud Rentls LP"]),
        ("q8", "far away", ["Kelvad Rentals LP"]),
        ("r1", "1", ["Mario Velzan", "Maria Velzan"]),
        ("r2", "1", ["Torzo A Quev"]),
        ("r2", "1", ["Torzo B Quev", "Not available", None]),
    ]
    rows = (
        {"property_id": property_id, "zip_code": zip_code, "names": names}
        for property_id, zip_code, names in ownership_records
    )
    resolved_df = parties.resolve_parties(records(spark, *rows))
    assert collect_sorted(
        resolved_df, "party_id", "owner_name", "matched_by", "party_kind"
    ) == [
        (1, "ISTHELO E BRUMAR", "form", "person"),
        (1, "Istelo E Brumar", "typo", "person"),
        (1, "Isthelo E Brumar", "preferred", "person"),
        (2, "Kelvud Rentals LP", "preferred", "organisation"),
        (2, "Kelvud Rentls LP", "typo", "organisation"),
        (3, "Kelvad Rentals LP", "preferred", "organisation"),
        (4, "Maria Velzan", "preferred", "person"),
        (5, "Mario Velzan", "preferred", "person"),
        (6, "Torzo A Quev", "preferred", "person"),
        (7, "Torzo B Quev", "preferred", "person"),
    ]


def test_each_sample_name_maps_to_one_party_and_party_ids_are_contiguous(
    spark, sample_dir
):
    resolved_pdf = queries.resolve_owner_entities(spark, sample_dir).toPandas()
    assert resolved_pdf.owner_name.is_unique and set(resolved_pdf.matched_by) == {
        "preferred",
        "form",
        "typo",
    }
    assert sorted(
        resolved_pdf.party_id[resolved_pdf.matched_by == "preferred"]
    ) == list(range(1, resolved_pdf.party_id.max() + 1))


def test_identity_clusters_are_transitive_and_ignore_placeholder_ids(spark):
    id_pairs = [
        ("a", "1"),
        ("b", "2"),
        ("b", "1"),
        (None, "2"),
        ("Unknown", ""),
        ("Unknown", ""),
        ("c", "Unknown"),
    ]
    rows = (
        {
            "property_id": property_id,
            "state": "QA",
            "county": "C",
            "assessor_id": assessor_id,
        }
        for property_id, assessor_id in id_pairs
    )
    assert [
        row[1:]
        for row in collect_sorted(
            identity.build_identity_clusters(records(spark, *rows))
        )
    ] == [
        *[(0, 4, 2)] * 4,
        (4, 1, 0),
        (5, 1, 0),
        (6, 1, 1),
    ]


def test_co_owner_groups_count_distinct_properties(spark):
    owner_lists = [
        ["C", "B", "b "],
        ["D", "C"],
        ["A", "D", "Unknown"],
        ["Z", "Unknown"],
        [],
    ]
    rows = (
        {"property_id": f"p{i}", "names": names} for i, names in enumerate(owner_lists)
    )
    groups_df = owners.group_co_owners(records(spark, *rows))
    assert collect_sorted(groups_df) == [
        *((name, "a", 4, 3) for name in "abcd"),
        ("z", "z", 1, 1),
    ]


@pytest.fixture(scope="module")
def read_deed(spark):
    def parse_deed(text):
        input_df = make_df(
            spark,
            "legal_description string, subdivision string",
            [(text, "Not available")],
        )
        attributes = (
            deeds.with_deed_attributes(input_df)
            .drop(*input_df.columns)
            .first()
            .asDict()
        )
        return attributes.pop("description_kind"), {
            name: value for name, value in attributes.items() if value
        }

    return parse_deed


@pytest.mark.parametrize(
    ("text", "kind", "attributes"),
    [
        (
            "LOT 2 BLK 13 ELMVALE SEC 2",
            "platted",
            {"lot": "2", "block": "13", "plat_name": "ELMVALE SEC 2"},
        ),
        (
            "Lotus Park, Block B, Lot 6a",
            "platted",
            {"lot": "6A", "block": "B", "plat_name": "LOTUS PARK"},
        ),
        (
            "#12 翠岚苑 PB 16/67",
            "platted",
            {"lot": "12", "plat_book": "16", "plat_page": "67", "plat_name": "翠岚苑"},
        ),
        (
            'N 50\' OF TRACT "15" L6 ELM',
            "platted",
            {"portion": "N 50'", "tract": "15", "lot": "6", "plat_name": "ELM"},
        ),
        (
            "SEC 6 NW¼ \\ PCL 5",
            "sectional",
            {"section": "6", "section_quarter": "NW", "parcel": "5"},
        ),
        (
            "LOTS 1 & 2 BLK 3 ELMVALE",
            "platted",
            {"lot": "1,2", "block": "3", "plat_name": "ELMVALE"},
        ),
        (
            "LOTS 4-7 BLOCK A OAK PARK",
            "platted",
            {"lot": "4-7", "block": "A", "plat_name": "OAK PARK"},
        ),
        (
            "LOTS 1, 3 THRU 5, AND 9 BLK AA, EL RIO",
            "platted",
            {"lot": "1,3-5,9", "block": "AA", "plat_name": "EL RIO"},
        ),
        ("see attached", "other", {}),
        ("Not available", "missing", {}),
    ],
)
def test_deed_attributes(read_deed, text, kind, attributes):
    assert read_deed(text) == (kind, attributes)


def test_parses_all_courses_in_long_metes_and_bounds_description(read_deed):
    rectangle_courses = [
        "N 30°15'36\" E 100 FT",
        "S 59°44'24\" E 1,000.5 FT",
        "S 30°15'36\" W 100 FT",
        "N 59°44'24\" W 1000.5 FT",
    ]
    courses = ",\nTH ".join(rectangle_courses * 500)
    kind, attributes = read_deed(
        f"BEG AT PIN,\r\nTH {courses}, thence North 0 deg West 3 feet TO POB"
    )
    assert (kind, attributes["course_count"]) == ("metes_and_bounds", 2001)
    assert (attributes["perimeter_ft"], attributes["closure_ft"]) == pytest.approx(
        (500 * 2201 + 3, 3)
    )
    azimuths = [
        course["azimuth_degrees"] for course in json.loads(attributes["courses"])
    ]
    assert azimuths[-5:] == pytest.approx([30.26, 120.26, 210.26, 300.26, 0])


def test_sample_plat_names_match_subdivisions(spark, sample_dir):
    parsed_df = queries.parse_legal_descriptions(spark, sample_dir)
    platted_df = parsed_df.where(
        "description_kind = 'platted' AND subdivision RLIKE '^[A-Z0-9 ]{2,}$'"
    )
    assert platted_df.count() > 1000
    assert platted_df.where("lot IS NULL OR plat_name != subdivision").isEmpty()
    assert parsed_df.where("description_kind = 'other'").isEmpty()
