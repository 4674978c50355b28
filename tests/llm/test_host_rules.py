"""Tests for text quality signals against a Python reference, and for host filtering on synthetic hosts."""

import random
from collections import Counter

import pytest

from parcelstar.llm.host_rules import (
    SIGNALS,
    drop_low_quality,
    estimate_prior,
    extract_host,
    evaluate_document_quality,
    compute_text_signals,
)
from tests.building import evaluate, make_df, collect_sorted, settings
from tests.llm.corpus import (
    SMALL_BATCH_SETTINGS,
    EDGE_CASE_ROWS,
    documents,
    sort_rows,
    prose,
    split_on_whitespace,
)


def compute_expected_signals(text):
    words = split_on_whitespace(text)
    lines = [line for line in text.split("\n") if split_on_whitespace(line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    counts = Counter(ngrams)
    return (
        len(words),
        sum(map(len, words)),
        sum(character in "#*$%&|<>" for character in text),
        len(lines) - len(set(lines)),
        len(
            {
                start + offset
                for start, ngram in enumerate(ngrams)
                if counts[ngram] > 1
                for offset in range(8)
            }
        ),
        sum("A" <= character <= "Z" for character in text),
        sum(word == previous_word for word, previous_word in zip(words[1:], words)),
    )


def test_signals_match_python_reference(spark):
    rng = random.Random(1)
    fragments = ["a ", "a ", "a ", "a\n", "B# ", " \n", "é|\r\n"]
    rows = [
        *EDGE_CASE_ROWS,
        *(
            (doc_id, "".join(rng.choices(fragments, k=rng.randrange(60))))
            for doc_id in range(300)
        ),
    ]
    actual = collect_sorted(
        compute_text_signals(documents(spark, rows)), "doc_key.doc_id", *SIGNALS
    )
    assert actual == sort_rows(
        (row[0], *compute_expected_signals(row[1] or "")) for row in rows
    )


def test_each_rule_flags_matching_low_quality_text(spark):
    words = prose(1).split()
    failing_text_by_rule = {
        "too_short": " ".join(words[:19]),
        "repeated_passages": " ".join(words + words[:15]),
        "repeated_lines": "\n".join(f"{word}\nmore" for word in words),
        "stuttering": " ".join(f"{word} {word}" for word in words),
        "symbols": " | ".join(words),
        "capitals": " ".join(words).upper(),
        "word_length": " ".join(word * 9 for word in words),
    }
    quality_df = evaluate_document_quality(
        documents(
            spark, enumerate([*failing_text_by_rule.values(), " ".join(words[:20])])
        )
    )
    assert [
        row[1:] for row in collect_sorted(quality_df, "doc_key", "failed_rules", "kept")
    ] == [
        *(([rule], False) for rule in failing_text_by_rule),
        ([], True),
    ]


def test_host_is_rejected_only_with_sufficient_evidence(spark):
    counts = {"spam": (3, 57), "new": (1, 2), None: (1, 20), "hot": (190, 10)}
    counts |= {f"h{n}": (18, 2 + n % 4) for n in range(20)}
    texts = [
        (text, host)
        for host, (n_passing, n_failing) in counts.items()
        for text in [prose(1)] * n_passing + ["junk"] * n_failing
    ]
    input_df = documents(spark, ((doc_id, *row) for doc_id, row in enumerate(texts)))
    with settings(spark, SMALL_BATCH_SETTINGS):
        filtered_df = drop_low_quality(input_df)
        retained_counts = dict(filtered_df.groupBy("source").count().collect())
    assert filtered_df.columns == input_df.columns
    assert retained_counts == {
        host: n_passing for host, (n_passing, _) in counts.items() if host != "spam"
    }


def test_recovers_prior_from_hosts_of_unequal_size(spark):
    rng, hosts = random.Random(2), []
    for _ in range(3000):
        n_documents, failure_rate = rng.choice([1, 5, 50]), rng.betavariate(2, 8)
        hosts.append(
            (n_documents, sum(rng.random() < failure_rate for _ in range(n_documents)))
        )
    prior = estimate_prior(make_df(spark, "documents bigint, failures bigint", hosts))
    assert prior == pytest.approx((0.2, 10), rel=0.15)


def test_handles_edge_case_rows_and_empty_input(spark):
    retained_ids = collect_sorted(
        drop_low_quality(documents(spark, EDGE_CASE_ROWS)), "doc_id"
    )
    assert retained_ids == [(-(2**63),), (906,), (907,), (907,), (907,), (None,)]
    assert drop_low_quality(documents(spark, [])).isEmpty()


def test_extracts_host_from_url(spark):
    expected = {
        "https://WWW.Shop.example:80/a?b": "shop.example",
        "not a url": None,
        None: None,
    }
    assert evaluate(spark, extract_host("text"), expected) == expected
