"""Test the generic operators against brute-force results, covering hot keys, ties and NULLs."""

import math
import random
from collections import defaultdict
from itertools import combinations, pairwise, product

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from parcelstar.operators import ordered_groups as scans
from parcelstar.operators.batches import split_into_batches
from parcelstar.operators.components import with_component
from parcelstar.operators.dimensions import (
    attach_surrogate_key,
    build_dimension,
    extend_dimension,
)
from parcelstar.operators.joins import broadcast_if_small, lookup_join
from parcelstar.operators.near_matches import find_one_edit_pairs
from parcelstar.operators.neighbours import nearest_neighbours
from parcelstar.operators.numbering import number_rows
from parcelstar.operators.ordered_groups import OrderedGroups
from parcelstar.operators.quantiles import exact_quantiles
from parcelstar.operators.ranking import (
    first_row_per_group,
    last_row_per_group,
    top_n_per_group,
)
from parcelstar.operators.salting import with_group_aggregates
from parcelstar.session import MAX_GROUP_ROWS_SETTING
from tests.building import get_final_plan, make_df, collect_sorted, settings

NO_BROADCAST = {"spark.sql.autoBroadcastJoinThreshold": -1}


@pytest.fixture(autouse=True)
def many_partitions(spark):
    """Disable partition coalescing and lower the group size threshold so that small inputs behave like large ones."""
    with settings(
        spark,
        {
            "spark.sql.adaptive.coalescePartitions.enabled": False,
            MAX_GROUP_ROWS_SETTING: 50,
        },
    ):
        yield


@pytest.fixture
def skewed(spark):
    """Return a DataFrame with about a third of its rows on a hot key, a third on a NULL key, and many tied values."""
    rng = random.Random(3)
    record_numbers = rng.sample(range(-(2**40), 2**60), 900)
    values = [rng.choice([1.0, 1.0, rng.random() * 9]) for _ in record_numbers]
    group_keys = [
        rng.choice(["hot", None, f"g{rng.randrange(80)}"]) for _ in record_numbers
    ]
    return make_df(
        spark,
        "g string, record_no bigint, value double",
        zip(group_keys, record_numbers, values),
    )


@pytest.mark.parametrize("within", [[], ["g"]])
def test_number_rows_matches_row_number_window(skewed, within):
    expected_df = skewed.withColumn(
        "n", F.row_number().over(Window.partitionBy(*within).orderBy("record_no"))
    )
    assert collect_sorted(
        number_rows(skewed.repartition(5), ["record_no"], "n", within)
    ) == collect_sorted(expected_df)


def test_number_rows_handles_empty_input(skewed):
    assert number_rows(skewed.limit(0), ["record_no"], "n").count() == 0


def test_dimension_build_and_key_lookup_are_null_safe(spark):
    rows = [(9, None, "x"), (2, "", "x"), (5, "x", None), (1, None, "x")]
    df = make_df(spark, "record_no bigint, a string, b string", rows)
    dimension_df = build_dimension(df, ["a", "b"], "key")
    keyed_df = attach_surrogate_key(df, dimension_df, ["a", "b"], "key")
    assert collect_sorted(keyed_df, "record_no", "key") == [
        (1, 1),
        (2, 2),
        (5, 3),
        (9, 1),
    ]


def test_extend_dimension_assigns_keys_after_existing_max(spark):
    existing_df = make_df(spark, "a string, key bigint", [(None, 3), ("x", 10)])
    incoming_df = make_df(
        spark, "record_no bigint, a string", [(1, None), (2, "z"), (3, "y"), (4, "z")]
    )
    members = collect_sorted(
        extend_dimension(incoming_df, existing_df, ["a"], "key"),
        "key",
        "a",
        "is_new",
        "record_count",
    )
    assert members == [(3, None, False, 1), (11, "z", True, 2), (12, "y", True, 1)]


@pytest.mark.parametrize(
    "key", ["if(id % 3 = 0, 0, id)", "if(id % 3 = 0, NULL, id)"], ids=["value", "null"]
)
def test_lookup_join_to_aggregate_splits_skewed_partition(spark, key):
    df = spark.range(60_000, numPartitions=8).selectExpr(
        f"{key} AS k", "sha2(string(id), 256) AS filler"
    )
    skew_conf = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "100k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "100k",
        "spark.sql.shuffle.partitions": 32,
    }
    with settings(spark, {**NO_BROADCAST, **skew_conf}):
        assert "skew=true" in get_final_plan(
            lookup_join(df, df.groupBy("k").count(), ["k"])
        )


def test_broadcast_if_small_respects_size_limit(spark):
    def get_join_plan(num_rows, text):
        lookup_df = spark.range(num_rows).withColumn("text", F.lit(text))
        return get_final_plan(
            spark.range(100).join(
                broadcast_if_small(lookup_df, max_bytes=1000), "id", "left"
            )
        )

    with settings(spark, NO_BROADCAST):
        assert "BroadcastHashJoin" in get_join_plan(10, "short")
        assert "SortMergeJoin" in get_join_plan(
            10, "long" * 100
        ) and "SortMergeJoin" in get_join_plan(100, "short")
        assert "Join" not in get_join_plan(0, "short")


def test_group_aggregates_match_window_and_distribute_hot_keys_across_partitions(
    spark, skewed
):
    expected_df = skewed.withColumn("top", F.max("value").over(Window.partitionBy("g")))
    with settings(spark, NO_BROADCAST):
        actual_df = with_group_aggregates(
            skewed, ["g"], "record_no", top="max(value)"
        ).checkpoint()
    assert collect_sorted(actual_df) == collect_sorted(expected_df)
    assert (
        actual_df.groupBy("g", F.spark_partition_id())
        .count()
        .where("count > 100")
        .isEmpty()
    )


def test_first_and_last_row_per_group_preserve_nulls(spark):
    df = make_df(
        spark,
        "g string, n int, s string",
        [(None, 1, None), (None, 2, "b"), ("x", 3, "c"), ("x", 4, None)],
    )
    assert collect_sorted(first_row_per_group(df, ["g"], ["n"])) == [
        ("x", 3, "c"),
        (None, 1, None),
    ]
    assert collect_sorted(last_row_per_group(df, ["g"], ["n"])) == [
        ("x", 4, None),
        (None, 2, "b"),
    ]


def test_top_n_per_group_applies_partial_limit_before_shuffle(skewed):
    assert ", 3, Partial" in get_final_plan(
        top_n_per_group(skewed, ["g"], ["record_no"], 3, "rank")
    )


def test_sliced_windows_match_unsliced_windows(skewed):
    def apply_windows(groups):
        first_pass = groups.with_columns(
            n=scans.row_number(),
            size=scans.group_size(),
            before=scans.previous_row("value"),
            high=scans.max_preceding("value"),
        )
        return (
            first_pass.where("value > 8.5 OR n = 1")
            .with_columns(m=scans.row_number(), after=scans.next_row("n"))
            .rows()
        )

    groups = OrderedGroups.of(skewed, ["g"], ["record_no"])
    slice_counts = groups.sliced.groupBy("g", "_slice").count().collect()
    assert {row.g for row in slice_counts} == {"hot", None} and max(
        row["count"] for row in slice_counts
    ) < 150
    assert collect_sorted(apply_windows(groups)) == collect_sorted(
        apply_windows(OrderedGroups(["g"], ["record_no"], skewed, None))
    )


def test_exact_quantiles_match_numpy(skewed):
    probabilities = {"low": 0.0, "p25": 0.25, "p50": 0.5, "p90": 0.9, "high": 1.0}
    values_by_group = defaultdict(list)
    for row in skewed.collect():
        values_by_group[row.g].append(row.value)
    actual = {
        row.g: list(row[1:])
        for row in exact_quantiles(skewed, ["g"], "value", probabilities).collect()
    }
    expected = {
        g: [len(values), *np.quantile(values, list(probabilities.values()))]
        for g, values in values_by_group.items()
    }
    assert actual == {g: pytest.approx(stats) for g, stats in expected.items()}


def test_connected_components_handle_long_chain_star_and_isolated_nodes(spark):
    node_ids = [f"n{number}" for number in random.Random(4).sample(range(10_000), 450)]
    chain = node_ids[:300]
    star = node_ids[300:440]
    pair = node_ids[440:442]
    isolated = node_ids[442:]
    edges = [
        *pairwise(chain),
        *((leaf, star[0]) for leaf in star),
        tuple(pair),
        tuple(reversed(pair)),
    ]
    nodes_df = make_df(spark, "node string", [(node_id,) for node_id in node_ids])
    with settings(spark, {MAX_GROUP_ROWS_SETTING: 100}):
        labelled_df = with_component(
            nodes_df, "node", make_df(spark, "a string, b string", edges)
        )
    components = labelled_df.groupBy("component").agg(F.collect_list("node")).collect()
    assert sorted(sorted(row[1]) for row in components) == sorted(
        map(sorted, [chain, star, pair, *zip(isolated)])
    )
    assert all(label in members for label, members in components)


def test_one_edit_pairs_match_brute_force(spark):
    vocabulary = [
        "".join(letters)
        for size in (1, 2, 3, 4)
        for letters in product("aé😀", repeat=size)
    ]
    rng = random.Random(5)
    groups = {group: rng.sample(vocabulary, 70) for group in ("x", None)}

    def is_one_edit_apart(a, b):
        if len(a) == len(b):
            return sum(x != y for x, y in zip(a, b)) == 1
        shorter, longer = sorted((a, b), key=len)
        return any(longer[:i] + longer[i + 1 :] == shorter for i in range(len(longer)))

    words_df = make_df(
        spark,
        "g string, word string",
        [(group, word) for group, words in groups.items() for word in words],
    )
    expected = [
        (g, *pair)
        for g, words in groups.items()
        for pair in combinations(sorted(words), 2)
        if is_one_edit_apart(*pair)
    ]
    assert collect_sorted(find_one_edit_pairs(words_df, "word", ["g"])) == expected


def test_one_edit_pairs_detect_edits_at_end_of_long_repetitive_strings(spark):
    words_df = make_df(
        spark,
        "word string",
        [("a" * 5000,), ("a" * 5001,), ("a" * 4998 + "bb",), ("a" * 4998 + "bc",)],
    )
    pairs_df = find_one_edit_pairs(words_df, "word", [])
    assert collect_sorted(pairs_df, F.length("word_a"), F.length("word_b")) == [
        (5000, 5000),
        (5000, 5001),
    ]


def test_nearest_neighbours_match_brute_force_in_dense_clusters_and_near_pole_and_antimeridian(
    spark,
):
    rng = random.Random(6)

    def sample_coordinates(latitude, longitude, max_offset, count):
        offsets = [
            (rng.uniform(-max_offset, max_offset), rng.uniform(-max_offset, max_offset))
            for _ in range(count)
        ]
        return [
            (latitude + d_lat, (longitude + d_lon + 180) % 360 - 180)
            for d_lat, d_lon in offsets
        ]

    coordinates = [
        *sample_coordinates(40, -100, 0.02, 200),
        *sample_coordinates(40, -100, 0, 60),
        *sample_coordinates(40.004, -100, 0.00001, 120),
        *sample_coordinates(-10, 180, 0.008, 50),
        *[(rng.uniform(89.99, 90), rng.uniform(-180, 180)) for _ in range(50)],
        (5.0, 5.0),
    ]
    points = [
        (index, rng.choice("ab"), *lat_lon, rng.choice([None, 1, 2, 3]))
        for index, lat_lon in enumerate(coordinates)
    ]
    candidates = [point for point in points if point[4] is not None]

    def haversine_m(a, b):
        (lat_a, lon_a), (lat_b, lon_b) = map(math.radians, a[2:4]), map(
            math.radians, b[2:4]
        )
        h = (
            math.sin((lat_b - lat_a) / 2) ** 2
            + math.cos(lat_a) * math.cos(lat_b) * math.sin((lon_b - lon_a) / 2) ** 2
        )
        return round(2 * 6_371_000 * math.asin(math.sqrt(h)))

    expected = []
    for point in points:
        ranked = sorted(
            (haversine_m(point, c), c[4], c[0])
            for c in candidates
            if c[1] == point[1] and c != point
        )
        expected += [
            (point[0], rank, neighbour_id, dist)
            for rank, (dist, _, neighbour_id) in enumerate(ranked[:5], 1)
            if dist <= 1000
        ]
    schema = "point_id bigint, kind string, latitude double, longitude double, preference int"
    actual_df = nearest_neighbours(
        make_df(spark, schema, points),
        ["kind"],
        count=5,
        radius_m=1000,
        shown_per_cell=4,
    )
    assert collect_sorted(actual_df) == expected


def test_batches_are_contiguous_and_preserve_all_rows(skewed):
    batches = [
        [row[0] for row in collect_sorted(batch, "record_no")]
        for batch in split_into_batches(skewed, "record_no", 4)
    ]
    assert [len(batch) for batch in batches] == pytest.approx([225] * 4, abs=5)
    assert sum(batches, []) == [row[0] for row in collect_sorted(skewed, "record_no")]
