"""Tests comparing context tree weighting scores and the unigram baseline with reference implementations."""

import math
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from parcelstar.llm.context_tree import score_documents, unigram_baseline
from tests.building import collect_sorted
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    ascii_lower,
    documents,
    sort_rows,
    prose,
    split_on_whitespace,
)


def iter_bit_decisions(text, depth):
    symbols = b"\xff" * depth + (text or "").encode() + b"\xff"
    for index in range(depth, len(symbols)):
        bits = f"{symbols[index]:08b}"
        for bit_index in range(8):
            yield bits[:bit_index], (
                symbols[index - depth : index][::-1],
                int(bits[bit_index]),
            )


def log_weighted(events, depth, level=0):
    """Compute the log of the weighted probability of (context, bit) pairs using the recursive definition."""
    log_estimate = 0.0
    counts = [0, 0]
    children = defaultdict(list)
    for context, bit in events:
        log_estimate += math.log((counts[bit] + 0.5) / (sum(counts) + 1))
        counts[bit] += 1
        children[context[level : level + 1]].append((context, bit))
    if level == depth:
        return log_estimate
    log_split = sum(
        log_weighted(child, depth, level + 1) for child in children.values()
    )
    return max(log_estimate, log_split) + math.log(
        (1 + math.exp(-abs(log_estimate - log_split))) / 2
    )


@pytest.mark.parametrize(("depth", "max_head_bytes"), [(0, 0), (3, 400)])
def test_score_matches_change_in_log_weighted_probability(spark, depth, max_head_bytes):
    texts = ["abracadabra abracadabra", "cadabra é", "", "abra😀 unseen", None]
    trees = defaultdict(list)
    for prefix, event in (
        decision for text in texts[:3] for decision in iter_bit_decisions(text, depth)
    ):
        trees[prefix].append(event)

    def log10_probability(text):
        decisions = iter_bit_decisions(text, depth)
        deltas = (
            log_weighted([*trees[key], event], depth) - log_weighted(trees[key], depth)
            for key, event in decisions
        )
        return sum(deltas) / math.log(10)

    input_df = documents(spark, enumerate(texts))
    scored_df = score_documents(
        input_df, F.col("doc_id") < 3, depth, max_head_bytes=max_head_bytes
    )
    actual = [
        row[1]
        for row in collect_sorted(scored_df, "doc_key.doc_id", "log10_probability")
    ]
    assert actual == pytest.approx(list(map(log10_probability, texts)), rel=1e-8)


def test_held_out_prose_compresses_better_than_noise_and_edge_cases_are_scored(spark):
    rows = [*EDGE_CASE_ROWS, (1, prose(1)), (2, prose(1)[::-1])]
    scored_df = score_documents(documents(spark, rows), F.col("doc_id") > 2)
    scores = collect_sorted(scored_df, "doc_key.doc_id", "n_bytes", "bits_per_byte")
    metrics = {doc_id: values for doc_id, *values in scores}
    assert len(scores) == len(rows) - 1 and all(
        0 < bits < math.inf for *_, bits in scores
    )
    assert metrics[1][1] < 3 and metrics[2][1] > 6
    assert metrics[900] == metrics[901] and (metrics[900][0], metrics[905][0]) == (
        1,
        30_001,
    )


def test_untrained_model_scores_eight_bits_per_byte(spark):
    scored_df = score_documents(documents(spark, [(1, "abc")]), F.lit(None), depth=1)
    assert collect_sorted(scored_df, "bits_per_byte") == [(pytest.approx(8),)]


def test_empty_input_returns_no_scores(spark):
    assert score_documents(documents(spark, []), F.lit(True), depth=1).isEmpty()
    assert unigram_baseline(documents(spark, []), F.lit(True)).isEmpty()


def test_unigram_baseline_counts_words_and_end_tokens(spark):
    def tokenize(text):
        return [*split_on_whitespace(ascii_lower(text)), None]

    counts = Counter(
        token
        for doc_id, text, _ in EDGE_CASE_ROWS
        if doc_id and doc_id > 902
        for token in tokenize(text)
    )

    def log10_probability(token):
        return math.log10(
            (counts[token] + 0.5) / (counts.total() + 0.5 * (len(counts) + 1))
        )

    expected = sort_rows(
        (
            doc_id,
            len(tokens),
            sum(token in counts for token in tokens),
            sum(map(log10_probability, tokens)),
        )
        for doc_id, tokens in (
            (doc_id, tokenize(text))
            for doc_id, text in {row[:2] for row in EDGE_CASE_ROWS}
        )
    )
    baseline_df = unigram_baseline(
        documents(spark, EDGE_CASE_ROWS), F.col("doc_id") > 902, max_head_bytes=2000
    )
    actual = collect_sorted(
        baseline_df,
        "doc_key.doc_id",
        "n_tokens",
        "n_known",
        "base_score",
        "train_tokens",
    )
    assert actual == [
        (*row[:3], pytest.approx(row[3]), counts.total()) for row in expected
    ]
