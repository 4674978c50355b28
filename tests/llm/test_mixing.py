"""Tests that temperature sampling weights match their formula and that samples meet their token budgets."""

import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from parcelstar.llm.mixing import mix_sources, compute_source_weights
from tests.building import get_final_plan, make_df, collect_sorted, settings
from tests.llm.corpus import SMALL_BATCH_SETTINGS, EDGE_CASE_ROWS, documents

TOKEN_COUNTS = [100, 900, 9000]


def weights(spark, **targets):
    weights_df = compute_source_weights(
        make_df(spark, "tokens bigint", zip(TOKEN_COUNTS)), **targets
    )
    _, exponents, source_weights = zip(
        *collect_sorted(weights_df, "tokens", "exponent", "weight")
    )
    unnormalized_weights = [tokens ** exponents[0] for tokens in TOKEN_COUNTS]
    assert source_weights == pytest.approx(
        [weight / sum(unnormalized_weights) for weight in unnormalized_weights]
    )
    return source_weights


def test_exponent_meets_target_entropy(spark):
    source_weights = weights(spark, target_entropy=1.2, max_epochs=100)
    assert -sum(
        weight * math.log2(weight) for weight in source_weights
    ) == pytest.approx(1.2, abs=1e-6)


def test_max_epochs_takes_precedence_over_target_entropy(spark):
    assert weights(spark, target_entropy=1.5, max_epochs=3)[0] * sum(
        TOKEN_COUNTS
    ) == pytest.approx(3 * 100, rel=1e-5)
    with pytest.raises(ValueError, match="epochs"):
        weights(spark, budget=30_001, max_epochs=3)


def test_weights_stay_proportional_when_entropy_exceeds_target(spark):
    assert weights(spark, target_entropy=0.1) == pytest.approx([0.01, 0.09, 0.9])


def test_sampling_meets_budgets_evenly_regardless_of_partitioning(spark):
    sources = ["hot"] * 900 + ["mid"] * 200 + [None] * 100
    input_df = documents(
        spark, ((n, "w " * (n % 19), source) for n, source in enumerate(sources))
    )

    def collect_samples(df, seed=0):
        mixed_df = mix_sources(
            df, budget=9000, target_entropy=2.0, block_tokens=100, seed=seed
        )
        return collect_sorted(
            mixed_df,
            "position",
            "document.source",
            "document.doc_id",
            "epoch",
            "n_tokens",
        )

    samples = collect_samples(input_df)
    sample_counts = Counter(row[2] for row in samples)
    for source in set(sources):
        assert sum(row[4] for row in samples if row[1] == source) == pytest.approx(
            3000, abs=10
        )
        assert sum(
            row[4] for row in samples if row[1] == source and row[0] < 0.2
        ) == pytest.approx(600, abs=10)
        source_sample_counts = [
            sample_counts[n] for n, name in enumerate(sources) if name == source
        ]
        assert max(source_sample_counts) - min(source_sample_counts) <= 1
    assert sorted(row[2:4] for row in samples) == sorted(
        (n, epoch) for n in sample_counts for epoch in range(sample_counts[n])
    )
    with settings(spark, SMALL_BATCH_SETTINGS):
        assert collect_samples(input_df.repartition(5)) == samples
    assert collect_samples(input_df, seed=1) != samples


def test_samples_edge_case_rows_without_python_udfs(spark):
    input_df = documents(spark, EDGE_CASE_ROWS)
    two_epochs_df = mix_sources(
        input_df, tokens=F.lit(None), budget=2 * len(EDGE_CASE_ROWS), target_entropy=0
    ).select("document.*")
    assert collect_sorted(two_epochs_df) == collect_sorted(input_df.union(input_df))
    assert not any(
        node in get_final_plan(two_epochs_df)
        for node in ("Python", "Pandas", "InArrow", "Cartesian", "NestedLoop")
    )
    assert mix_sources(input_df.limit(0)).isEmpty()
