"""Tests for line deduplication against a Python reference, including a hot key that spans ranges and batches."""

import random
from collections import defaultdict

import pytest

from parcelstar.llm.line_dedup import apply_keep_bitmaps, build_keep_bitmaps
from tests.building import collect_sorted, settings
from tests.llm.corpus import (
    SMALL_BATCH_SETTINGS,
    EDGE_CASE_ROWS,
    ascii_lower,
    documents,
    sort_rows,
)


def expected_texts(rows, min_documents, keep_first):
    locations_by_line = defaultdict(list)
    for document in sorted(
        {(row[0], row[1] or "") for row in rows},
        key=lambda doc: (doc[0] is not None, doc[0] or 0),
    ):
        for position, line in enumerate(document[1].split("\n")):
            locations_by_line[ascii_lower(line).strip(" \t\n\v\f\r")].append(
                (document, position)
            )
    frequent_line_locations = [
        locations
        for key, locations in locations_by_line.items()
        if key and len({location[0] for location in locations}) >= min_documents
    ]
    dropped_locations = {
        location
        for locations in frequent_line_locations
        for location in locations[keep_first:]
    }
    for doc_id, text in ((row[0], row[1] or "") for row in rows):
        lines = text.split("\n")
        retained_lines = [
            line
            for position, line in enumerate(lines)
            if ((doc_id, text), position) not in dropped_locations
        ]
        yield doc_id, "\n".join(retained_lines), len(lines), len(lines) - len(
            retained_lines
        )


@pytest.mark.parametrize(
    ("min_documents", "keep_first"), [(1, True), (10, False), (10, True), (120, False)]
)
def test_line_deduplication_matches_python_reference(spark, min_documents, keep_first):
    rng = random.Random(min_documents)

    def generate_line():
        return rng.choice(
            [
                "Share this",
                " SHARE this\r",
                "",
                " ",
                "É",
                "é",
                *[f"line {rng.randrange(60)}"] * 3,
            ]
        )

    rows = [
        *EDGE_CASE_ROWS,
        *(
            (n, "\n".join(generate_line() for _ in range(rng.randrange(20))))
            for n in range(200)
        ),
    ]
    rows += [(300, "mine\n" * 50), (None, "share this"), rows[20]]
    input_df = documents(spark, rows)
    with settings(spark, SMALL_BATCH_SETTINGS):
        deduplicated_df = apply_keep_bitmaps(
            input_df, build_keep_bitmaps(input_df, min_documents, keep_first)
        )
        actual = collect_sorted(
            deduplicated_df, "doc_id", "text", "n_lines", "n_dropped"
        )
    assert actual == sort_rows(expected_texts(rows, min_documents, keep_first))


def test_keeps_first_occurrence_when_duplicate_rows_span_batches(spark):
    input_df = documents(spark, [(1, "a\nb\na")] * 20 + [(2, "a")])
    with settings(spark, SMALL_BATCH_SETTINGS):
        assert collect_sorted(
            build_keep_bitmaps(input_df), "doc_key.doc_id", "keep_runs"
        ) == [(1, [(0, 2)]), (2, [])]


def test_keep_bitmaps_are_run_length_encoded(spark):
    input_df = documents(spark, [(1, "a\nb\na\na\nc"), (2, "a"), (3, None)])
    assert collect_sorted(
        build_keep_bitmaps(input_df), "doc_key.doc_id", "n_lines", "keep_runs"
    ) == [
        (1, 5, [(0, 2), (4, 1)]),
        (2, 1, []),
        (3, 1, [(0, 1)]),
    ]
    assert build_keep_bitmaps(input_df.limit(0)).isEmpty()
