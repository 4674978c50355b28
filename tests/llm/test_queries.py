"""Test the LLM queries and corpus pipeline against SQL, Python reference implementations and held-out labels."""

import html
import math
import os
import re
import struct
import zlib
from collections import Counter
from itertools import accumulate

import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from parcelstar.llm import queries
from parcelstar.plain_sql import get_plain_sql
from tests.building import make_df, collect_sorted
from tests.comparing import assert_same_rows, run_sql
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    ascii_lower,
    documents,
    prose,
    split_on_whitespace,
)
from tests.llm.test_simhash import (
    hamming_distance,
    fingerprint,
    find_connected_components,
)


def table(sample_dir, table_name, *columns):
    return sorted(
        zip(
            *pq.read_table(f"{sample_dir}/{table_name}.parquet", columns=list(columns))
            .to_pydict()
            .values()
        )
    )


def in_fold_one(doc_id, num_folds):
    return zlib.crc32(str(doc_id).encode()) % num_folds == 1


@pytest.fixture(scope="module")
def texts(sample_dir):
    return dict(table(sample_dir, "documents", "doc_id", "text"))


@pytest.mark.parametrize(
    "query", [queries.quality_verdicts, queries.boilerplate_line_removal]
)
def test_query_matches_reference_sql(spark, sample_dir, query):
    assert_same_rows(
        query(spark, sample_dir), run_sql(get_plain_sql(query.__name__), sample_dir)
    )


def test_stored_tokens_match_reference_tokenizer(spark, sample_dir, texts):
    tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], queries.TOKENIZER_NAME)
    )
    sequences = [
        [*encoding.ids, 0]
        for encoding in tokenizer.encode_batch(
            list(texts.values()), add_special_tokens=False
        )
    ]
    checksums = [
        zlib.crc32(struct.pack(f"<{len(token_ids)}I", *token_ids))
        for token_ids in sequences
    ]
    expected = zip(
        texts,
        accumulate(map(len, sequences), initial=0),
        map(len, sequences),
        checksums,
    )
    assert collect_sorted(queries.stored_tokens(spark, sample_dir)) == list(expected)


def test_page_texts_extracts_article_content(spark, sample_dir):
    def extract_article_text(page_html):
        article_html = re.search("<article>(.*)</article>", page_html, re.DOTALL)[1]
        return " ".join(html.unescape(re.sub("<[^>]*>", " ", article_html)).split())

    expected = [
        (page_id, extract_article_text(page_html))
        for page_id, page_html in table(sample_dir, "pages", "page_id", "html")
    ]
    assert (
        collect_sorted(queries.page_texts(spark, sample_dir), "page_id", "text")
        == expected
    )


def test_language_model_scores_include_unigram_baseline(spark, sample_dir, texts):
    tokens_by_doc = {
        doc_id: [*split_on_whitespace(ascii_lower(text)), None]
        for doc_id, text in texts.items()
    }
    train_counts = Counter(
        token
        for doc_id, tokens in tokens_by_doc.items()
        if not in_fold_one(doc_id, 5)
        for token in tokens
    )
    train_total = train_counts.total()
    score_rows = collect_sorted(queries.language_model_scores(spark, sample_dir))
    for row, (doc_id, tokens) in zip(score_rows, tokens_by_doc.items(), strict=True):
        baseline = sum(
            math.log10(
                (train_counts[token] + 0.5)
                / (train_total + 0.5 * (len(train_counts) + 1))
            )
            for token in tokens
        )
        in_vocab_count = sum(token in train_counts for token in tokens)
        assert row[:6] == (
            doc_id,
            in_fold_one(doc_id, 5),
            len(tokens),
            in_vocab_count,
            train_total,
            pytest.approx(baseline),
        )
    assert sorted(row[-1] for row in score_rows if row[1])[100] < 2.5


def test_simhash_groups_match_brute_force(spark, sample_dir, texts):
    fingerprints = {doc_id: fingerprint(text) % 2**64 for doc_id, text in texts.items()}
    groups = find_connected_components(
        fingerprints,
        (
            (a, b)
            for a in fingerprints
            for b in range(a)
            if hamming_distance(fingerprints[a], fingerprints[b]) <= 2
        ),
    )
    expected = [
        (doc_id, f"{value:016x}", min(groups[doc_id]))
        for doc_id, value in fingerprints.items()
    ]
    assert collect_sorted(queries.simhash_groups(spark, sample_dir)) == expected


def test_toxicity_meets_minimum_f1_on_held_out_labels(spark, sample_dir):
    labels = dict(table(sample_dir, "labels", "doc_id", "toxic"))
    labeled_rows = [
        row
        for row in queries.toxicity_scores(spark, sample_dir).collect()
        if row.doc_id in labels
    ]
    assert all(row.held_out == in_fold_one(row.doc_id, 3) for row in labeled_rows)
    confusion_matrix = Counter(
        (labels[row.doc_id], row.predicted) for row in labeled_rows if row.held_out
    )
    assert confusion_matrix[1, 1] >= 2 * (
        confusion_matrix[1, 0] + confusion_matrix[0, 1]
    )


def test_source_mixture_approximates_corpus_token_count(spark, sample_dir, texts):
    tokens_per_source = (
        queries.source_mixture(spark, sample_dir)
        .groupBy("source")
        .sum("n_tokens")
        .toPandas()["sum(n_tokens)"]
    )
    assert tokens_per_source.sum() == pytest.approx(
        sum(len(split_on_whitespace(text)) + 1 for text in texts.values()), rel=0.02
    )


def test_benchmark_leaks_flags_exactly_the_contaminated_documents(
    spark, sample_dir, texts
):
    def normalize(text):
        return " ".join(re.findall(r"[^\W_]+", text.lower()))

    benchmark_texts = [
        normalize(text) for _, text in table(sample_dir, "benchmark", "item_id", "text")
    ]
    expected_flags = [
        any(map(normalize(text).__contains__, benchmark_texts))
        for text in texts.values()
    ]
    assert collect_sorted(
        queries.benchmark_leaks(spark, sample_dir), "doc_id", "contaminated"
    ) == list(zip(texts, expected_flags))
    assert any(expected_flags)


def test_pipeline_drops_low_quality_duplicate_and_contaminated_documents(
    spark, tmp_path
):
    low_quality = (50, "Buy now!", "a")
    duplicate = (51, prose(1).title(), "a")
    contaminated = (52, f"{prose(52)} {prose(99, 20)}", "a")
    rows = [
        *((n, prose(n), "a") for n in range(10)),
        low_quality,
        duplicate,
        contaminated,
        *((*row[:2], "a") for row in EDGE_CASE_ROWS),
    ]
    documents(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    benchmark_df = make_df(spark, "item_id bigint, text string", [(1, prose(99, 20))])
    benchmark_df.write.parquet(str(tmp_path / "benchmark.parquet"))
    stored_rows = collect_sorted(
        corpus_pipeline.run(spark, str(tmp_path)), "start", "doc_id"
    )
    assert [doc_id for _, doc_id in stored_rows] == [
        None,
        -(2**63),
        *range(10),
        906,
        907,
        907,
    ]


def test_stages_accept_empty_input_and_all_but_last_preserve_schema(spark, sample_dir):
    empty_df = documents(spark, [])
    stage_outputs = [
        stage(spark, empty_df, sample_dir) for _, stage in corpus_pipeline.STAGES
    ]
    assert all(df.isEmpty() for df in stage_outputs)
    assert all(df.dtypes == empty_df.dtypes for df in stage_outputs[:-1])
