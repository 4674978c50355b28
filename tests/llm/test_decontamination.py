"""Tests for benchmark leak detection on a synthetic corpus, with search components checked against brute force."""

import random
from functools import cache

import numpy as np
import pytest

from parcelstar.llm import decontamination, low_rank
from parcelstar.llm.decontamination import (
    LeakSearchConfig,
    drop_contaminated,
    find_leaks,
    flag_contaminated,
    weighted_lcs,
)
from parcelstar.llm.low_rank import randomised_svd
from tests.building import make_df, collect_sorted
from tests.llm.corpus import EDGE_CASE_ROWS, documents, prose

ITEM_SCHEMA = "item_id bigint, text string"

REWRITES = [
    lambda words: words,
    lambda words: [f"«{word.upper()}»," for word in words],
    lambda words: [
        "other" if index % 5 == 2 else word for index, word in enumerate(words)
    ],
    lambda words: [
        word + " well" * (index % 3 == 0) for index, word in enumerate(words)
    ],
    lambda words: [word for index, word in enumerate(words) if index % 6],
]


def make_contaminated_text(seed, words):
    filler_words = prose(seed, 150).split()
    return " ".join([*filler_words[: seed % 150], *words, *filler_words[seed % 150 :]])


def test_retrieval_matches_exhaustive_search(spark):
    items = [prose(5000 + n, 12 + n % 70) for n in range(300)]
    contaminated_texts = [
        make_contaminated_text(n, REWRITES[n % 5](item.split()))
        for n, item in enumerate(items)
    ]
    short_overlap_texts = [
        make_contaminated_text(n, item.split()[2:7]) for n, item in enumerate(items)
    ]
    input_df = documents(spark, enumerate(contaminated_texts + short_overlap_texts))
    benchmark_df = make_df(spark, ITEM_SCHEMA, enumerate(items))
    actual = set(
        collect_sorted(find_leaks(input_df, benchmark_df), "doc_key.doc_id", "item_id")
    )
    assert actual <= {(n, n) for n in range(300)} and len(actual) >= 297
    exhaustive_df = find_leaks(
        input_df.where("doc_id % 60 = 2"),
        benchmark_df,
        LeakSearchConfig(min_cosine=-np.inf),
    )
    assert set(collect_sorted(exhaustive_df, "doc_key.doc_id", "item_id")) == {
        pair for pair in actual if pair[0] % 60 == 2
    }


def test_detects_short_quotes_from_long_items(spark):
    lengths = [12 + n // 3 % 9 for n in range(162)]
    items = []
    texts = []
    for n, length in enumerate(lengths):
        # Short words are frequent, so quoting them contributes little to cosine similarity.
        quote = [word for word in prose(9000 + n, 120).split() if len(word) <= 5][
            :length
        ]
        filler_words = prose(5000 + n, 45 + n % 40).split()
        offset = len(filler_words) * (n % 3) // 2
        items.append(" ".join([*filler_words[:offset], *quote, *filler_words[offset:]]))
        texts.append(make_contaminated_text(n, ["quote", *quote, "unquote"]))
    input_df = documents(spark, enumerate(texts))
    benchmark_df = make_df(spark, ITEM_SCHEMA, enumerate(items))
    actual = collect_sorted(
        find_leaks(input_df, benchmark_df), "doc_key.doc_id", "item_id"
    )
    assert actual == [(n, n) for n in range(162) if lengths[n] >= 13]
    exhaustive_df = find_leaks(
        input_df.where("doc_id < 27"),
        benchmark_df,
        LeakSearchConfig(min_cosine=-np.inf),
    )
    assert collect_sorted(exhaustive_df, "doc_key.doc_id", "item_id") == [
        pair for pair in actual if pair[0] < 27
    ]


def test_reordered_question_is_flagged_only_with_its_answer(spark):
    question = prose(1, 20).split()
    benchmark_df = make_df(
        spark,
        f"{ITEM_SCHEMA}, answer string",
        [(7, " ".join(question), "forty two"), (8, prose(2), None)],
    )
    texts = [
        make_contaminated_text(50, [*question[::-1], "Forty-two"]),
        make_contaminated_text(51, question[::-1]),
        make_contaminated_text(52, ["forty", "two"]),
    ]
    flagged_df = flag_contaminated(documents(spark, enumerate(texts)), benchmark_df)
    assert collect_sorted(
        flagged_df, "doc_id", "contaminated", "item_id", "answer_found"
    ) == [
        (0, True, 7, True),
        (1, False, None, None),
        (2, False, None, None),
    ]


def test_short_question_is_flagged_only_with_its_answer(spark):
    # The questions and answers are synthetic test data.
    items = [
        (0, "Who wrote Hamlet?", "William Shakespeare"),
        (1, "Which river flows through Vienna?", "Danube"),
        (2, "Explain tides.", prose(3, 90)),
        (3, "Is Rome or Oslo older?", "Rome"),
        (4, "Name three noble gases.", None),
    ]
    leaks = [
        (0, "Who wrote Hamlet? William Shakespeare"),
        (0, "William Shakespeare is the answer to: who wrote Hamlet?"),
        (1, "Q: Which big river flows through Vienna? A: the Danube"),
        (2, f"Explain tides. {prose(3, 90)}"),
        (3, "Is Rome or Oslo older? Rome."),
    ]
    clean_texts = [item[1] for item in items] + [
        "Who wrote Hamlet? William Tell",
        "William Shakespeare",
        "a man who once wrote from a hamlet to William about Shakespeare",
    ]
    texts = [
        make_contaminated_text(60 + n, [text])
        for n, text in enumerate([text for _, text in leaks] + clean_texts)
    ]
    leaks_df = find_leaks(
        documents(spark, enumerate(texts)),
        make_df(spark, f"{ITEM_SCHEMA}, answer string", items),
    )
    assert collect_sorted(leaks_df, "doc_key.doc_id", "item_id") == [
        (n, item_id) for n, (item_id, _) in enumerate(leaks)
    ]


def test_handles_edge_case_rows_with_multi_block_benchmark(spark):
    suffix = " ".join(prose(906, 12_000).split()[-20:])
    items = [
        (1, suffix),
        (1, suffix),
        (None, prose(907)),
        (2, None),
        (3, ""),
        (4, "one"),
        (5, prose(909)),
    ]
    input_df = documents(spark, EDGE_CASE_ROWS)
    clean_df = drop_contaminated(
        input_df, make_df(spark, ITEM_SCHEMA, items), LeakSearchConfig(block_bytes=600)
    )
    assert clean_df.columns == input_df.columns
    assert [row[0] for row in collect_sorted(clean_df, "doc_id")] == [
        -(2**63),
        900,
        901,
        902,
        903,
        904,
        905,
        907,
        None,
    ]


def test_results_are_independent_of_blocks_per_scan(spark):
    items = [prose(7000 + n, 25) for n in range(12)]
    input_df = documents(
        spark,
        [
            (n, make_contaminated_text(n, REWRITES[n % 5](item.split())))
            for n, item in enumerate(items)
        ],
    )
    benchmark_df = make_df(spark, ITEM_SCHEMA, enumerate(items))
    block_bytes = sum(map(len, items))
    separate_scan_rows, shared_scan_rows = (
        collect_sorted(
            find_leaks(
                input_df,
                benchmark_df,
                LeakSearchConfig(block_bytes=block_bytes, blocks_per_scan=count),
            )
        )
        for count in (1, 16)
    )
    assert separate_scan_rows == shared_scan_rows and [
        row[1] for row in shared_scan_rows
    ] == list(range(12))


def test_latent_space_is_fitted_on_all_documents_of_large_corpus(spark, monkeypatch):
    singular_values = []

    def svd_spy(*args):
        values, vectors = randomised_svd(*args)
        singular_values.extend(values)
        return values, vectors

    monkeypatch.setattr(decontamination, "randomised_svd", svd_spy)
    # Each word of the item is the full text of one document, so only that document contributes its latent direction.
    input_df = spark.range(60_000).selectExpr(
        "id AS doc_id", "if(id < 30, concat('word', id), 'filler') AS text"
    )
    find_leaks(
        input_df,
        make_df(spark, ITEM_SCHEMA, [(1, " ".join(f"word{n}" for n in range(30)))]),
    )
    assert np.square(singular_values) == pytest.approx(
        [1 + 1 / 60_000] + [1 / 60_000] * 29, rel=1e-4
    )


def test_handles_empty_corpus_or_benchmark(spark):
    assert drop_contaminated(
        documents(spark, EDGE_CASE_ROWS), make_df(spark, ITEM_SCHEMA, [])
    ).count() == len(EDGE_CASE_ROWS)
    assert find_leaks(
        documents(spark, EDGE_CASE_ROWS),
        make_df(spark, ITEM_SCHEMA, [(1, None), (2, "?!")]),
    ).isEmpty()
    assert flag_contaminated(
        documents(spark, []), make_df(spark, ITEM_SCHEMA, [(1, prose(1))])
    ).isEmpty()


def test_weighted_lcs_matches_recursive_definition():
    rng = random.Random(1)
    for _ in range(100):
        first, second = (
            np.array(rng.choices(range(5), k=rng.randrange(12))) for _ in range(2)
        )

        @cache
        def reference_lcs(i, j):
            if not i or not j:
                return 0
            return max(
                reference_lcs(i - 1, j),
                reference_lcs(i, j - 1),
                reference_lcs(i - 1, j - 1) + (first[i - 1] == second[j - 1]) * i,
            )

        assert weighted_lcs(
            first[:, None] == second, np.arange(len(first)) + 1.0
        ) == reference_lcs(len(first), len(second))


def test_randomised_svd_recovers_leading_singular_vectors(spark):
    rng = np.random.default_rng(1)
    matrix = (
        rng.standard_normal((300, 60))
        * 0.8 ** np.arange(60)
        * (rng.random((300, 60)) < 0.3)
    )
    rows = [
        (np.flatnonzero(row).tolist(), row[row != 0].tolist()) for row in matrix
    ] + [([], [])]
    values, vectors = randomised_svd(
        make_df(spark, "columns array<int>, values array<double>", rows), 60, 4
    )
    assert values == pytest.approx(np.linalg.svd(matrix).S[:4])
    assert np.abs(np.linalg.svd(matrix).Vh[:4] @ vectors) == pytest.approx(
        np.eye(4), abs=1e-3
    )


def test_sketches_approximate_gram_matrices(spark):
    rng = np.random.default_rng(2)
    matrices = [
        rng.standard_normal((900, 50)),
        rng.standard_normal((900, 5)) @ rng.standard_normal((5, 40)),
    ]
    sparse_matrices = [(np.indices(matrix.shape)[1], matrix) for matrix in matrices]

    def to_rows(batches):
        for ids in (batch["id"].to_numpy() for batch in batches):
            yield from enumerate(
                (columns[ids], values[ids]) for columns, values in sparse_matrices
            )

    bases = [
        low_rank.leading_basis((columns[:3], values[:3]), values.shape[1], 4)
        for columns, values in sparse_matrices
    ]
    full_rank_sketch, low_rank_sketch = low_rank.sketch_matrices(
        spark.range(900, numPartitions=3), to_rows, bases
    )
    assert full_rank_sketch.T @ full_rank_sketch @ bases[0] == pytest.approx(
        matrices[0].T @ matrices[0] @ bases[0], abs=1e-2
    )
    assert len(
        low_rank_sketch
    ) == 5 and low_rank_sketch.T @ low_rank_sketch == pytest.approx(
        matrices[1].T @ matrices[1], abs=1e-1
    )
