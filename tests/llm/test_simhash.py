"""Test SimHash fingerprints, bit-sliced Hamming search and near-duplicate grouping against brute force."""

import random
from itertools import combinations

import numpy as np
import pytest
import xxhash

from parcelstar.llm.hamming import find_pairs_within_radius, find_hamming_edges
from parcelstar.llm.simhash import drop_near_duplicates, near_duplicate_groups
from tests.building import make_df, collect_sorted, settings
from tests.llm.corpus import (
    SMALL_BATCH_SETTINGS,
    EDGE_CASE_ROWS,
    ascii_lower,
    documents,
    sort_rows,
    prose,
    split_on_whitespace,
)


def to_signed_int64(value):
    return value - (value >> 63 << 64)


def hamming_distance(left, right):
    return ((left ^ right) % 2**64).bit_count()


def fingerprint(text):
    words = split_on_whitespace(ascii_lower(text))
    shingle_starts = range(max(len(words) - 2, 1) if words else 0)
    hashes = [
        xxhash.xxh64_intdigest(" ".join(words[start : start + 3]).encode(), 42)
        for start in shingle_starts
    ]
    return to_signed_int64(
        sum(
            1 << bit
            for bit in range(64)
            if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
        )
    )


def find_connected_components(nodes, edges):
    components = {node: frozenset([node]) for node in nodes}
    for src, dst in edges:
        merged = components[src] | components[dst]
        components.update(dict.fromkeys(merged, merged))
    return components


def make_clustered_fingerprints(seed, size):
    rng = random.Random(seed)
    centres = [0, 2**64 - 1, rng.getrandbits(64)]
    flip_masks = (
        sum(1 << bit for bit in rng.sample(range(40, 64), rng.randrange(2, 6)))
        for _ in range(size)
    )
    return sorted({to_signed_int64(rng.choice(centres) ^ mask) for mask in flip_masks})


@pytest.mark.parametrize("radius", [0, 1, 2, 3, 4, 7])
def test_pairs_within_radius_match_brute_force_per_bucket(radius):
    fingerprints = make_clustered_fingerprints(radius, 300) * 2
    is_bucket_start = np.isin(np.arange(len(fingerprints)), [0, 1, 63, 64, 130])
    bucket_ids = np.cumsum(is_bucket_start)
    actual = [
        pair
        for batch in find_pairs_within_radius(
            np.array(fingerprints).view(np.uint64), is_bucket_start, radius
        )
        for pair in zip(*batch)
    ]
    all_pairs = combinations(range(len(fingerprints)), 2)
    assert actual == [
        (a, b)
        for a, b in all_pairs
        if bucket_ids[a] == bucket_ids[b]
        and hamming_distance(fingerprints[a], fingerprints[b]) <= radius
    ]


def test_splitting_oversized_buckets_preserves_connected_components(spark):
    fingerprints = make_clustered_fingerprints(1, 900)
    with settings(spark, SMALL_BATCH_SETTINGS):
        edges = collect_sorted(
            find_hamming_edges(
                make_df(spark, "fingerprint bigint", zip(fingerprints)),
                2,
                max_bucket=12,
            )
        )
    expected = find_connected_components(
        fingerprints,
        (
            pair
            for pair in combinations(fingerprints, 2)
            if hamming_distance(*pair) <= 2
        ),
    )
    assert find_connected_components(fingerprints, edges) == expected and 3 < len(
        set(expected.values())
    ) < len(fingerprints)


def test_near_duplicate_groups_match_brute_force(spark):
    original_words = prose(1, 500).split()
    edited_texts = [
        " ".join([*original_words[:pos], "edit", *original_words[pos + 1 :]])
        for pos in range(0, 500, 10)
    ]
    rows = [
        *EDGE_CASE_ROWS,
        *enumerate(
            [prose(2)] * 60
            + [prose(2).upper(), *edited_texts, *map(prose, range(3, 30))]
        ),
    ]
    fingerprints = [fingerprint(row[1]) for row in rows]
    indexes = range(len(rows))
    groups = find_connected_components(
        indexes,
        (
            (a, b)
            for a, b in combinations(indexes, 2)
            if hamming_distance(fingerprints[a], fingerprints[b]) <= 2
        ),
    )
    first_doc_ids = [
        sort_rows(rows[member][:1] for member in groups[index])[0][0]
        for index in indexes
    ]
    assert (
        len(
            {
                fingerprints[member]
                for member in max(
                    groups.values(),
                    key=lambda group: len({fingerprints[m] for m in group}),
                )
            }
        )
        > 5
    )
    with settings(spark, {"spark.parcelstar.maxGroupRows": 20}):
        groups_df = near_duplicate_groups(documents(spark, rows))
    actual = collect_sorted(
        groups_df, "doc_key.doc_id", "fingerprint", "first_key.doc_id"
    )
    assert actual == sort_rows(
        (row[0], *rest) for row, *rest in zip(rows, fingerprints, first_doc_ids)
    )


def test_drop_near_duplicates_keeps_one_row_per_group(spark):
    rows = [
        (None, prose(1), "a"),
        (3, prose(1), "b"),
        (3, prose(1), "a"),
        (4, prose(1)),
        (None, prose(2), "c"),
    ]
    input_df = documents(spark, [*rows, (5, None), (6, "")])
    deduplicated_df = drop_near_duplicates(input_df)
    assert deduplicated_df.columns == input_df.columns
    assert collect_sorted(deduplicated_df, "doc_id", "source") == [
        (3, "a"),
        (5, None),
        (None, "c"),
    ]
    assert drop_near_duplicates(input_df.limit(0)).isEmpty()
