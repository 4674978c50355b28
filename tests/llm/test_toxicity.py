"""Test the string kernel against brute force and the toxicity classifier on held-out texts with synthetic insults."""

import math
import random
import re
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from parcelstar.llm.string_kernel import SubsequenceKernel
from parcelstar.llm.toxicity import fit_toxicity, score_toxicity
from tests.building import make_df, collect_sorted
from tests.llm.corpus import EDGE_CASE_ROWS, documents, prose

INSULTS = ["nitwit", "blockhead", "dunderhead", "numbskull", "scoundrel"]
LABELS_SCHEMA = "doc_id bigint, toxic bigint"


def make_text_with_word(seed, word, length=60):
    words = prose(seed, length).split(" ")
    words.insert(random.Random(seed).randrange(len(words)), word)
    return " ".join(words)


@pytest.fixture(scope="module")
def model(spark):
    texts = [
        make_text_with_word(n, INSULTS[n % 5]) if n % 4 == 0 else prose(n)
        for n in range(400)
    ]
    labels = [(n, int(n % 4 == 0)) for n in range(400)] + [
        (0, 0),
        (1, None),
        (None, 1),
        (900, 0),
        (901, 1),
        (5000, 1),
    ]
    return fit_toxicity(
        documents(spark, [*enumerate(texts), *EDGE_CASE_ROWS]),
        make_df(spark, LABELS_SCHEMA, labels),
    )


def score_texts(spark, model, texts):
    return [
        row[1]
        for row in collect_sorted(
            score_toxicity(documents(spark, enumerate(texts)), model)
        )
    ]


def test_subsequence_kernel_matches_brute_force():
    def build_feature_vector(word):
        padded, weights = f" {word} ", Counter()
        for a, b, c in combinations(range(len(padded)), 3):
            if max(b - a, c - b) <= 3:
                weights[padded[a] + padded[b] + padded[c]] += 0.5 ** (c - a - 2)
        return {
            key: weight / math.hypot(*weights.values())
            for key, weight in weights.items()
        }

    def score_landmark_match(word, landmark):
        is_match = len(landmark) >= 4 and re.fullmatch(".*".join(landmark), word)
        return 0.8 ** (len(word) - len(landmark)) if is_match else 0

    def compute_kernel(a, b):
        cosine = sum(
            weight * build_feature_vector(b).get(key, 0)
            for key, weight in build_feature_vector(a).items()
        )
        return cosine**2 + sum(
            score_landmark_match(a, landmark) * score_landmark_match(b, landmark)
            for landmark in landmarks
        )

    landmarks = [
        "",
        "a",
        "aaaaaa",
        "nitwit",
        "nitxwit",
        "twin",
        "é😀é",
        "abcdefghij" * 3,
    ]
    words = [*landmarks, "n1i2txw3it", "nitwits", "aaaaa", "aaaaaaa", "tiwn"]
    expected = np.array(
        [[compute_kernel(word, landmark) for landmark in landmarks] for word in words]
    )
    assert SubsequenceKernel(landmarks, 0.5, 2, 0.8).matrix(
        pa.array(words)
    ) == pytest.approx(expected, abs=1e-6)
    assert np.linalg.eigvalsh(expected[: len(landmarks)]).min() > -1e-9


def test_separates_clean_and_toxic_held_out_texts(spark, model):
    assert max(score_texts(spark, model, map(prose, range(1000, 1200)))) < 0.3
    assert (
        min(
            score_texts(
                spark,
                model,
                (
                    make_text_with_word(n, INSULTS[n % 5].title())
                    for n in range(1000, 1100)
                ),
            )
        )
        > 0.7
    )


def test_detects_obfuscated_insults(spark, model):
    obfuscated_insults = [
        "n.i.t.w.i.t",
        "b l o c k h e a d",
        "dunderxhead",
        "numbskuull",
        "scoun7drel",
        "blo_ck-head!",
    ]
    assert (
        min(
            score_texts(
                spark,
                model,
                (make_text_with_word(2000, word) for word in obfuscated_insults),
            )
        )
        > 0.7
    )


def test_detects_insults_with_multiple_inserted_characters(spark, model):
    obfuscated_insults = [
        "nixtwqit",
        "bl0ocxkhe4ad",
        "duunnderrhead",
        "num1b2sk3ull",
        "scxouxndrxel",
    ]
    assert (
        min(
            score_texts(
                spark,
                model,
                (make_text_with_word(2001, word) for word in obfuscated_insults),
            )
        )
        > 0.7
    )


def test_detects_insults_split_by_whitespace(spark, model):
    # The split spellings are synthetic test data.
    split_insults = [
        f"{word[:pos]} {word[pos:]}" for word in INSULTS for pos in range(1, len(word))
    ]
    split_insults += ["Dun der\nhead!", "block - head", "a n itwit"]
    texts = [make_text_with_word(2002, word) for word in split_insults] + [
        prose(2003, 23).replace(".", "") + " nit wit"
    ]
    assert sum(score > 0.7 for score in score_texts(spark, model, texts)) == len(texts)
    assert (
        max(
            score_texts(
                spark,
                model,
                [make_text_with_word(2002, word) for word in ["nit. Wit", "unit with"]],
            )
        )
        < 0.3
    )


def test_detects_insult_at_end_of_long_text(spark, model):
    clean_score, toxic_score = score_texts(
        spark, model, [prose(1, 50_000), prose(1, 50_000) + " nitwit"]
    )
    assert clean_score < 0.3 and toxic_score > 0.7


def test_edge_case_rows_score_low_and_empty_input_returns_no_rows(spark, model):
    score_rows = collect_sorted(score_toxicity(documents(spark, EDGE_CASE_ROWS), model))
    assert len(score_rows) == len(EDGE_CASE_ROWS) and all(
        0 < score < 0.3 for _, score in score_rows
    )
    assert 0 < score_texts(spark, model, [None])[0] < 0.3
    assert score_toxicity(documents(spark, []), model).isEmpty()


@pytest.mark.parametrize(
    ("labels", "score"), [([], 0.5), ([(903, 0)], 0.25), ([(903, 0), (901, 1)], 0.5)]
)
def test_falls_back_to_smoothed_prior_when_a_class_has_no_words(spark, labels, score):
    constant_model = fit_toxicity(
        documents(spark, EDGE_CASE_ROWS), make_df(spark, LABELS_SCHEMA, labels)
    )
    assert score_texts(spark, constant_model, ["", "nitwit"]) == pytest.approx(
        [score, score]
    )


def test_conflicting_labels_give_neutral_score(spark):
    neutral_model = fit_toxicity(
        documents(spark, [(1, "same"), (2, "same")]),
        make_df(spark, LABELS_SCHEMA, [(1, 0), (2, 1)]),
    )
    assert score_texts(spark, neutral_model, ["same"]) == pytest.approx([0.5])
