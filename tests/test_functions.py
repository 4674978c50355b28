"""Test column expressions. Input strings are synthetic and some are deliberately malformed."""

import csv
import datetime as dt
import io
import json
import random

import pytest
from pyspark.sql import functions as F

from parcelstar.functions.cells import cell_validation_error, parse_cell
from parcelstar.functions.csv_text import csv_cells, split_csv_rows
from parcelstar.functions.dates import (
    calendar_parts,
    parse_iso_timestamp,
    format_utc_timestamp,
)
from parcelstar.functions.json_values import (
    canonical_json,
    json_type,
    parse_json,
    parse_json_array,
    scalar_at,
)
from parcelstar.functions.nested import feature_entries
from parcelstar.functions.text import address_key, tidy_name
from parcelstar.model import Field, FieldType
from tests.building import evaluate, settings


def test_parse_iso_timestamp_normalizes_offsets_and_truncates_to_microseconds(spark):
    expected = {
        "1970-01-01T00:00:01.5Z": 1_500_000,
        "1970-01-01T05:30:01.500+0530": 1_500_000,
        "1969-12-31T19:00:01.500000999-05:00": 1_500_000,
        "1970-01-01T18:00:00.0+18:00": 0,
        "1969-12-31T23:59:59.9999999Z": -1,
    }
    assert (
        evaluate(spark, F.unix_micros(parse_iso_timestamp("text")), expected)
        == expected
    )


def test_parse_iso_timestamp_returns_null_for_incomplete_or_invalid_input(spark):
    invalid_timestamps = [
        None,
        "",
        "Not available",
        "2020-08-04",
        "2020-08-04T00:00:00Z",
        "2020-08-04T00:00:00.000",
        "2020-08-04 00:00:00.000Z",
        " 2020-08-04T00:00:00.000Z",
        "2020-08-04T00:00:00.000Z\n",
        "2020-08-04T00:00:00.0000000000Z",
        "2020-02-30T00:00:00.000Z",
        "0000-01-01T00:00:00.000Z",
        "2020-08-04T24:00:00.000Z",
        "2020-08-04T23:59:60.000Z",
        "2020-08-04T00:00:00.000+18:01",
        "2020-08-04T00:00:00.000+0560",
        "2020-08-04T00:00:00.000+05",
        "２０２０-08-04T00:00:00.000Z",
    ]
    assert evaluate(
        spark, parse_iso_timestamp("text"), invalid_timestamps
    ) == dict.fromkeys(invalid_timestamps)


@pytest.mark.parametrize("zone", ["UTC", "America/Los_Angeles", "Pacific/Kiritimati"])
def test_calendar_parts_use_utc_regardless_of_session_time_zone(spark, zone):
    expected = {
        "2020-12-31T23:30:00.9-05:00": (
            2021,
            1,
            "January",
            1,
            "2021-01-01 04:30:00+00:00",
        ),
        "1969-12-31T23:59:59.5Z": (
            1969,
            12,
            "December",
            4,
            "1969-12-31 23:59:59+00:00",
        ),
        "2021-03-14T02:30:00.0Z": (2021, 3, "March", 1, "2021-03-14 02:30:00+00:00"),
        "1994-12-31T12:00:00.0Z": (
            1994,
            12,
            "December",
            4,
            "1994-12-31 12:00:00+00:00",
        ),
        "undated": (None, None, None, None, None),
    }
    timestamp_col = parse_iso_timestamp("text")
    with settings(spark, {"spark.sql.session.timeZone": zone}):
        assert (
            evaluate(
                spark,
                F.struct(
                    *calendar_parts(timestamp_col).values(),
                    format_utc_timestamp(timestamp_col),
                ),
                expected,
            )
            == expected
        )


def test_canonical_json(spark):
    expected = {
        '{ "b" : [2.0, 1.50, {"z": null, "a": 100.0}],\n"a": true }': '{"a":true,"b":[2,1.5,{"a":100,"z":null}]}',
        r'{"k": "Crépi \/ 8\" \\ \n"}': r'{"k":"Crépi / 8\" \\ \n"}',
        '{"a": 1, "a": 2}': '{"a":2}',
        '[1e2, 2.5E-7, -0.0, -0e0, 1E22, "1.0E5 2.0", 0.05]': f'[100,0.00000025,0,0,{10**22},"1.0E5 2.0",0.05]',
        '{"😀": 1, "Ａ": "😀"}': '{"Ａ":"😀","😀":1}',
        '"see listing"': '"see listing"',
        '"null"': '"null"',
        " 2.0 ": "2",
        "[]": "[]",
        '{"k": ["a", "end-of-json-text"]}': '{"k":["a","end-of-json-text"]}',
    }
    assert evaluate(spark, canonical_json("text"), expected) == expected


def test_json_parsers_require_exactly_one_valid_value(spark):
    invalid_json = [
        None,
        "",
        " ",
        '{"a": tr',
        "[1,]",
        "{'a': 1}",
        "NaN",
        "01",
        "[1] x",
        "[1]]",
        "[1][2]",
        "[1],[2]",
        "{}}",
    ]
    invalid_json += [
        "[NaN]",
        "['a']",
        '["a\nb"]',
        '[1],"end-of-json-text"] junk',
        '[1],["end-of-json-text"]] junk',
    ]
    assert evaluate(
        spark, canonical_json("text"), [*invalid_json, "null"]
    ) == dict.fromkeys([*invalid_json, "null"])
    assert evaluate(
        spark, parse_json("text", "array<int>"), invalid_json
    ) == dict.fromkeys(invalid_json)
    non_arrays = [*invalid_json, "null", "{}", '{"a": [1]}', '""', "1"]
    assert evaluate(spark, parse_json_array("text"), non_arrays) == dict.fromkeys(
        non_arrays
    )


def test_parse_json_array_preserves_element_types(spark):
    text = '[null,"1",1,1.5,{"a":[true]},[]]'
    assert evaluate(spark, F.to_json(parse_json_array("text")), [text, " [ ] "]) == {
        text: text,
        " [ ] ": "[]",
    }


def test_canonical_json_matches_stdlib_on_random_values(spark):
    rng = random.Random(1)

    def make_string():
        return "".join(rng.choices('ab"\\/é😀Ａ .0E\n', k=rng.randrange(4)))

    def make_value(depth):
        factories = [
            make_string,
            lambda: rng.randrange(-9, 9),
            lambda: rng.randrange(99) + 0.25,
            lambda: True,
        ]
        if depth:
            factories += [
                lambda: [make_value(depth - 1), None],
                lambda: {make_string(): make_value(depth - 1) for _ in range(4)},
            ] * 2
        return rng.choice(factories)()

    values = [make_value(3) for _ in range(300)]
    expected = {
        json.dumps(value, indent=1): json.dumps(
            value, sort_keys=True, ensure_ascii=False, separators=(",", ":")
        )
        for value in values
    }
    assert evaluate(spark, canonical_json("text"), expected) == expected


def test_scalars_are_never_coerced(spark):
    variant_col = F.parse_json("text")
    scalar_cols = [
        scalar_at(variant_col, "$", data_type)
        for data_type in ("string", "double", "int", "boolean")
    ]
    result_col = F.struct(json_type(variant_col), *scalar_cols)
    expected = {
        '"7"': ("string", "7", None, None, None),
        '"true"': ("string", "true", None, None, None),
        "7": ("number", None, 7.0, 7, None),
        "7.5": ("number", None, 7.5, None, None),
        "5e-1": ("number", None, 0.5, None, None),
        "3000000000": ("number", None, 3e9, None, None),
        "true": ("boolean", None, None, None, True),
        "null": ("null", None, None, None, None),
        "[7]": ("array", None, None, None, None),
        "{}": ("object", None, None, None, None),
    }
    assert evaluate(spark, result_col, expected) == expected


def test_feature_entries_extracts_top_level_booleans_and_strings(spark):
    expected = {
        '{"a": false, "b": "true", "c": 1, "d": {"e": true}, "f": null}': [
            ("a", "false", True),
            ("b", "true", False),
        ],
        "{}": [],
        '["a"]': None,
        '{"a": tr': None,
    }
    assert evaluate(spark, feature_entries("text"), expected) == expected


@pytest.mark.parametrize(
    ("field", "fitting", "misfits", "problem"),
    [
        (
            Field("text", FieldType.NUMBER),
            {" 1.5 ": 1.5, "+.5": 0.5, "5.": 5.0, "-1.2E+3": -1200.0},
            [
                "  ",
                "NaN",
                "Infinity",
                "1e999",
                "1d",
                "0x10",
                "1,000.0",
                "$5",
                "\t1",
                "not available",
            ],
            "not_number",
        ),
        (
            Field("text", FieldType.WHOLE),
            {" +7 ": 7, "-2147483648": -(2**31)},
            ["2017.0", "2147483648", "1e3"],
            "not_whole",
        ),
        (
            Field("text", FieldType.KEY),
            {"9223372036854775807": 2**63 - 1},
            ["9223372036854775808", "1.0"],
            "not_key",
        ),
        (
            Field("text", FieldType.DATE),
            {
                "2020-02-29": dt.date(2020, 2, 29),
                "2020-02-29 25 o'clock\n": dt.date(2020, 2, 29),
            },
            ["2020-02-30", "2020-2-3", " 2020-02-03", "2020-02-03T00:00", "2020"],
            "not_date",
        ),
    ],
    ids=["number", "whole", "key", "date"],
)
def test_cells_are_parsed_and_validated_by_field_type(
    spark, field, fitting, misfits, problem
):
    expected = {
        **dict.fromkeys([None, "", " ", "Not available"], (None, None)),
        **{cell: (value, None) for cell, value in fitting.items()},
        **dict.fromkeys(misfits, (None, problem)),
    }
    assert (
        evaluate(
            spark, F.struct(parse_cell(field), cell_validation_error(field)), expected
        )
        == expected
    )


def test_text_length_counts_code_points_and_trailing_spaces(spark):
    expected = {"😀😀": None, "ab ": "too_long", "Not available": None}
    assert (
        evaluate(spark, cell_validation_error(Field("text", max_length=2)), expected)
        == expected
    )


def test_csv_parsing_round_trips_csv_writer_output(spark):
    rng = random.Random(2)
    fragments, expected = ['"', ",", "\n", "\r\n", "\\", "#", " ", "é"], {}
    for i in range(200):
        rows = [
            ["".join(rng.choices(fragments, k=rng.randrange(4))) for _ in range(3)]
            for _ in range(i % 4)
        ]
        buffer = io.StringIO()
        quoting = rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
        csv.writer(
            buffer, lineterminator=rng.choice(["\n", "\r\n", "\n\r\n"]), quoting=quoting
        ).writerows(rows)
        expected[rng.choice(["", "\N{BYTE ORDER MARK}"]) + buffer.getvalue()] = rows
    expected['a,"' + '""x,\n' * 50_000 + '"'] = [["a", '"x,\n' * 50_000]]
    assert (
        evaluate(spark, F.transform(split_csv_rows("text"), csv_cells), expected)
        == expected
    )


def test_tidy_name_normalizes_only_case_and_spaces(spark):
    expected = {
        "  Ada   B  ÑU ": "ada b ñu",
        "a\tb": "a\tb",
        " ": None,
        "NOT  Available": None,
        None: None,
    }
    assert evaluate(spark, tidy_name("text"), expected) == expected


def test_address_keys_abbreviate_whole_words_only(spark):
    expected = {
        "12 Cañón STREET,  #4": "12 cañón st 4",
        "Broad Courtyard Road.": "broad courtyard rd",
        "--": "",
    }
    assert evaluate(spark, address_key("text"), expected) == expected
