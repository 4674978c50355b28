"""Toxicity scoring with a sentence-level SVM, a subsequence string kernel and the Nystroem approximation.

The kernel between two sentences is the sum of a ``SubsequenceKernel`` over all their word pairs. It is approximated
with a few hundred landmark words (Williams and Seeger, NIPS 2000), so a linear SVM can be trained. A sentence's margin
is then a sum over its words, and each task evaluates the kernel once per distinct word. A document's score is its
maximum sentence score. If adjacent words spell a toxic landmark, the text is also scored with those words merged.
"""

from __future__ import annotations

import string
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelstar.llm.batches import (
    CHUNK_BYTES,
    Batches,
    Columns,
    StringFunctionCache,
    Tokens,
    split_batches,
    map_batches,
    sizes_to_offsets,
    run_starts,
    chunk_ranges,
    split_words,
    strings_from_utf8,
    utf8_bytes,
)
from parcelstar.llm.documents import doc_id, doc_text
from parcelstar.llm.string_kernel import SubsequenceKernel
from parcelstar.scratch import removing_scratch_tables, materialize_as_parquet

# Split longer sentences so that unpunctuated text cannot dilute an insult's score.
_MAX_SENTENCE_WORDS = 24
_SENTENCE_ENDS = list(b".!?")
_MINING_PASSES, _NEGATIVES_PER_PASS = 2, 3000
_INSERTED = string.ascii_lowercase + string.digits
_MAX_INSERTIONS = 2

# Words are stemmed to prefixes of these lengths. _CUE_PRECISION is the probability that a text containing an insult
# is toxic, and _SURE_EVIDENCE is the log-likelihood ratio above which a word is treated as an insult.
_STEM_LENGTHS = (4, 5, 6, 7, None)
_CUE_PRECISION, _SURE_EVIDENCE = 0.97, 10.0

# To tolerate label noise, up to this fraction of toxic texts may contribute no positive sentence.
_LABEL_NOISE_RATE = 0.05

# Ratio of obfuscated to unobfuscated toxic texts assumed when calibrating scores.
_OBFUSCATION_RATE = 0.2


@dataclass(frozen=True)
class ToxicityModel:
    """Kernel model in which a sentence's toxicity log-odds are ``bias`` plus its words' weighted kernel values."""

    kernel: SubsequenceKernel
    weights: np.ndarray
    bias: float


class _Sentences(NamedTuple):
    """Tokenized sentences: the words in order, each word's sentence index and each sentence's text index."""

    words: pa.Array
    of_word: np.ndarray
    texts: np.ndarray


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return ``doc_id`` and a toxicity ``score`` from 0 to 1 for each row, based only on that row's full text.

    A text without words is scored as an empty sentence. Duplicate rows are preserved. No shuffle is required.
    """
    landmarks = model.kernel.landmarks
    landmark_scores = model.kernel.times(
        pa.array(landmarks, pa.string()), model.weights
    )
    insults = [
        landmarks[index].encode()
        for index in _top_positive_indices(
            np.maximum(landmark_scores, 0), len(landmarks)
        )
    ]

    def score_batches(batches: Batches) -> Iterator[Columns]:
        score_normalized = StringFunctionCache(
            lambda words: pa.array(model.kernel.times(words, model.weights)), 8 << 20
        )
        score_words = StringFunctionCache(
            lambda words: score_normalized(_normalize_spelling(words)), 4 << 20
        )
        normalize = StringFunctionCache(_normalize_spelling, 8 << 20)

        def compute_max_margins(words: Tokens, n_texts: int) -> np.ndarray:
            sentences = _split_sentences(words)
            sentence_margins = np.bincount(
                sentences.of_word, score_words(sentences.words).to_numpy()
            )
            return _max_by_group(sentence_margins, sentences.texts, n_texts)

        for chunk in split_batches(batches, max_bytes=3 * CHUNK_BYTES):
            words = split_words(chunk["text"])
            margins = compute_max_margins(words, len(chunk))
            merged = _merge_split_insults(words, normalize(words.values), insults)
            if len(text_ids := np.unique(merged.owners)):
                margins[text_ids] = np.maximum(
                    margins, compute_max_margins(merged, len(chunk))
                )[text_ids]
            yield {"doc_id": chunk["doc_id"], "score": _sigmoid(margins + model.bias)}

    return map_batches(
        documents.select(doc_id(), doc_text()),
        score_batches,
        "doc_id bigint, score double",
    )


@removing_scratch_tables()
def fit_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    max_documents: int = 1500,
    max_text_bytes: int = 6 << 20,
    landmarks: int = 256,
    penalty: float = 10.0,
) -> ToxicityModel:
    """Fit a toxicity model from sentence- or document-level ``labels`` (``doc_id``, ``toxic`` as 0 or 1).

    Whole texts are sampled, up to ``max_documents`` and ``max_text_bytes`` per class. Training uses multiple-instance
    learning (Andrews, Tsochantaridis and Hofmann, NIPS 2002): all sentences of a non-toxic text are negative, and the
    top-scoring sentences of a toxic text are positive. Positives are selected first by words specific to toxic texts,
    then by margin. Each is augmented with a copy that has characters inserted into its most toxic word. Margins are
    calibrated to probabilities with Platt scaling.

    NULL labels and ids are ignored, and an id with conflicting labels is treated as toxic. If either class is missing,
    the model predicts a constant score: the smoothed fraction of toxic labels.
    """
    sample = (
        _sample_labeled_documents(documents, labels, max_documents, max_text_bytes)
        .toArrow()
        .sort_by("draw")
    )
    is_toxic = sample["toxic"].to_numpy()
    sentences = _split_sentences(split_words(sample["text"].combine_chunks()))
    if len(set(is_toxic[sentences.texts])) < 2:
        prior_odds = (is_toxic.sum() + 0.5) / ((~is_toxic).sum() + 0.5)
        return ToxicityModel(
            SubsequenceKernel([]), np.zeros(0), float(np.log(prior_odds))
        )
    raw_words = pc.dictionary_encode(sentences.words)
    normalized_words = pc.dictionary_encode(_normalize_spelling(raw_words.dictionary))
    sentences = sentences._replace(
        words=normalized_words.indices.to_numpy()[raw_words.indices.to_numpy()]
    )
    return _train(sentences, normalized_words.dictionary, is_toxic, landmarks, penalty)


def _sample_labeled_documents(
    documents: DataFrame, labels: DataFrame, max_documents: int, max_text_bytes: int
) -> DataFrame:
    """Sample documents per class. Ids are sampled first and broadcast, so the join does not shuffle the texts."""
    valid_labels = labels.select(
        doc_id(), (F.col("toxic").cast("int") > 0).alias("toxic")
    ).dropna()
    shuffled = (
        valid_labels.groupBy("doc_id")
        .agg(F.max("toxic").alias("toxic"))
        .orderBy(F.xxhash64("doc_id"))
    )
    sampled_ids = (
        shuffled.where("toxic")
        .limit(max_documents)
        .union(shuffled.where("NOT toxic").limit(max_documents))
    )
    texts = documents.select(doc_id(), doc_text()).join(
        F.broadcast(sampled_ids), "doc_id"
    )
    texts = texts.select("text", "toxic", F.xxhash64("text", "toxic").alias("draw"))
    texts = materialize_as_parquet(
        texts.where(F.octet_length("text") <= max_text_bytes).distinct()
    )
    sizes = (
        texts.select("draw", "toxic", F.octet_length("text"))
        .orderBy("draw")
        .head(2 * max_documents)
    )
    remaining_bytes = dict.fromkeys((False, True), max_text_bytes)
    cutoffs = {}
    predicate = F.lit(False)
    for sample_hash, is_toxic, size in sizes:
        remaining_bytes[is_toxic] -= size
        if remaining_bytes[is_toxic] >= 0:
            cutoffs[is_toxic] = sample_hash
    for is_toxic, sample_hash in cutoffs.items():
        predicate |= (F.col("toxic") == is_toxic) & (F.col("draw") <= sample_hash)
    return texts.where(predicate)


def _train(
    sentences: _Sentences,
    vocabulary: pa.Array,
    is_toxic: np.ndarray,
    landmarks: int,
    penalty: float,
) -> ToxicityModel:
    """Train and calibrate the SVM. Each pass uses selected positives, random negatives and any mined hard negatives."""
    rng = np.random.default_rng(0)
    in_toxic_text = is_toxic[sentences.texts]
    word_scores = _compute_log_likelihood_ratios(sentences, vocabulary, is_toxic)
    kernel = SubsequenceKernel(
        _choose_landmarks(sentences, vocabulary, is_toxic, word_scores, landmarks)
    )
    eigenvalues, eigenvectors = np.linalg.eigh(
        kernel.matrix(pa.array(kernel.landmarks)).astype(float)
    )
    whitening = eigenvectors / np.sqrt(np.maximum(eigenvalues, 1e-4))
    margins = _max_by_group(
        word_scores[sentences.words], sentences.of_word, len(in_toxic_text)
    )
    threshold = _SURE_EVIDENCE
    negative_pool = np.flatnonzero(~in_toxic_text)
    negatives = rng.permutation(negative_pool)[:_NEGATIVES_PER_PASS]
    for _ in range(_MINING_PASSES):
        positives = np.sort(
            rng.permutation(
                _select_positive_instances(
                    margins, sentences.texts, is_toxic, threshold
                )
            )[: 3 * is_toxic.sum()]
        )
        positive_features = _compute_sentence_kernel(
            kernel, vocabulary, sentences, positives
        )
        top_word_ids = sentences.words[
            _argmax_by_group(word_scores[sentences.words], sentences.of_word)
        ]
        cues = vocabulary.take(top_word_ids[positives])
        obfuscated_features = (
            positive_features
            - kernel.matrix(cues)
            + kernel.matrix(_obfuscate_words(cues, rng))
        )
        features = np.concatenate(
            [
                positive_features,
                obfuscated_features,
                _compute_sentence_kernel(
                    kernel, vocabulary, sentences, np.unique(negatives)
                ),
            ]
        )
        *coefficients, intercept = _fit_svm(
            features @ whitening,
            np.arange(len(features)) < 2 * len(positive_features),
            penalty,
        )
        weights = whitening @ coefficients
        threshold = -intercept
        word_scores = kernel.times(vocabulary, weights)
        margins = np.bincount(sentences.of_word, word_scores[sentences.words])
        negatives = np.append(
            negatives,
            negative_pool[np.argsort(-margins[negative_pool])[:_NEGATIVES_PER_PASS]],
        )
    obfuscated_margins = rng.choice(
        obfuscated_features @ weights, int(_OBFUSCATION_RATE * is_toxic.sum())
    )
    text_margins = np.append(
        _max_by_group(margins, sentences.texts, len(is_toxic)), obfuscated_margins
    )
    slope, bias = _fit_sigmoid(
        text_margins, np.append(is_toxic, np.ones(len(obfuscated_margins), bool))
    )
    return ToxicityModel(kernel, slope * weights, bias)


def _select_positive_instances(
    scores: np.ndarray, text_ids: np.ndarray, is_toxic: np.ndarray, threshold: float
) -> np.ndarray:
    """Return the indices of instances in toxic texts that score above ``threshold`` or highest in their text.

    The lowest per-text maxima are dropped as label noise unless they exceed the threshold.
    """
    top_indices = _argmax_by_group(scores, text_ids)
    top_indices = top_indices[is_toxic[text_ids[top_indices]]]
    confident_indices = top_indices[
        np.argsort(scores[top_indices], kind="stable")[
            int(_LABEL_NOISE_RATE * len(top_indices)) :
        ]
    ]
    return np.union1d(
        confident_indices, np.flatnonzero((scores > threshold) & is_toxic[text_ids])
    )


def _obfuscate_words(words: pa.Array, rng: np.random.Generator) -> pa.Array:
    """Insert random characters into each word, as data augmentation to make the model robust to obfuscation."""

    def insert_random_chars(word: str) -> str:
        for _ in range(rng.integers(_MAX_INSERTIONS) + 1):
            position = rng.integers(1, max(len(word), 2))
            word = (
                word[:position]
                + _INSERTED[rng.integers(len(_INSERTED))]
                + word[position:]
            )
        return word

    return pa.array(map(insert_random_chars, words.to_pylist()), pa.string())


def _compute_log_likelihood_ratios(
    sentences: _Sentences, vocabulary: pa.Array, is_toxic: np.ndarray
) -> np.ndarray:
    """Compute the log-likelihood ratio that each word or one of its stems is an insult, from its texts' labels."""

    def deduplicate_pairs(
        text_ids: np.ndarray, words: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        pairs = np.sort(text_ids * len(vocabulary) + words)
        return np.divmod(pairs[run_starts(pairs)], len(vocabulary))

    text_ids, words = deduplicate_pairs(
        sentences.texts[sentences.of_word], sentences.words
    )
    base_rate = min(is_toxic[text_ids].mean(), 0.9)
    word_scores = np.zeros(len(vocabulary))
    for length in _STEM_LENGTHS:
        word_to_stem = pc.dictionary_encode(
            pc.utf8_slice_codeunits(vocabulary, 0, length)
        ).indices.to_numpy()
        stem_text_ids, stem_ids = deduplicate_pairs(text_ids, word_to_stem[words])
        toxic_counts, nontoxic_counts = (
            np.bincount(
                stem_ids[is_toxic[stem_text_ids] == label], minlength=len(vocabulary)
            )
            for label in (True, False)
        )
        log_ratios = toxic_counts * np.log(
            _CUE_PRECISION / base_rate
        ) + nontoxic_counts * np.log((1 - _CUE_PRECISION) / (1 - base_rate))
        word_scores = np.maximum(word_scores, log_ratios[word_to_stem])
    return word_scores


def _choose_landmarks(
    sentences: _Sentences,
    vocabulary: pa.Array,
    is_toxic: np.ndarray,
    word_scores: np.ndarray,
    n_landmarks: int,
) -> list[str]:
    """Select landmarks: up to half are toxic cue words, and the rest are similar non-toxic words for contrast."""
    text_ids = sentences.texts[sentences.of_word]
    nontoxic_counts = np.bincount(
        sentences.words[~is_toxic[text_ids]], minlength=len(vocabulary)
    )
    positive_counts = np.bincount(
        sentences.words[
            _select_positive_instances(
                word_scores[sentences.words], text_ids, is_toxic, _SURE_EVIDENCE
            )
        ]
    )
    cue_ids = _top_positive_indices(
        positive_counts
        * (1 + np.minimum(word_scores[: len(positive_counts)], _SURE_EVIDENCE)),
        n_landmarks // 2,
    )
    nontoxic_counts[cue_ids] = 0
    candidate_ids = _top_positive_indices(nontoxic_counts, 200 * n_landmarks)
    cues = vocabulary.take(cue_ids).to_pylist()
    similarity = SubsequenceKernel(cues).times(
        vocabulary.take(candidate_ids), np.ones(len(cues))
    )
    return (
        cues
        + vocabulary.take(
            candidate_ids[_top_positive_indices(similarity, n_landmarks - len(cues))]
        ).to_pylist()
    )


def _compute_sentence_kernel(
    kernel: SubsequenceKernel,
    vocabulary: pa.Array,
    sentences: _Sentences,
    sentence_ids: np.ndarray,
) -> np.ndarray:
    """Compute the kernel matrix between the selected sentences and the landmarks. ``sentence_ids`` must be sorted."""
    word_mask = np.isin(sentences.of_word, sentence_ids)
    word_ids = sentences.words[word_mask]
    lengths = np.bincount(sentences.of_word[word_mask])[sentence_ids]
    offsets, sums = sizes_to_offsets(lengths), []
    for start, stop in chunk_ranges(lengths, 1 << 14):
        unique_ids, inverse = np.unique(
            word_ids[offsets[start] : offsets[stop]], return_inverse=True
        )
        word_features = kernel.matrix(vocabulary.take(unique_ids))[inverse]
        sums.append(
            np.add.reduceat(word_features, offsets[start:stop] - offsets[start])
        )
    return np.concatenate(sums)


def _fit_svm(
    features: np.ndarray, is_positive: np.ndarray, penalty: float
) -> np.ndarray:
    """Fit a linear SVM using Newton's method on the squared hinge loss (Chapelle, 2007).

    Returns the weights with the intercept as the last element.
    """
    design_matrix = np.column_stack([features, np.ones(len(features))])
    targets = np.where(is_positive, 1.0, -1.0)
    ridge = np.diag([*np.full(features.shape[1], 0.5 / penalty), 1e-6])

    def loss(candidate: np.ndarray) -> float:
        return candidate @ ridge @ candidate + np.sum(
            np.maximum(1 - targets * (design_matrix @ candidate), 0) ** 2
        )

    weights = np.zeros(design_matrix.shape[1])
    for _ in range(50):
        is_support = targets * (design_matrix @ weights) < 1
        step = (
            np.linalg.solve(
                design_matrix[is_support].T @ design_matrix[is_support] + ridge,
                design_matrix[is_support].T @ targets[is_support],
            )
            - weights
        )
        while loss(weights + step) > loss(weights):
            step /= 2
        weights += step
        if np.abs(step).max() < 1e-6:
            break
    return weights


def _fit_sigmoid(margins: np.ndarray, is_positive: np.ndarray) -> tuple[float, float]:
    """Fit the Platt scaling slope and intercept, using smoothed targets and balanced class weights."""
    class_counts = np.where(is_positive, is_positive.sum(), (~is_positive).sum())
    targets = np.where(is_positive, class_counts + 1, 1) / (class_counts + 2)
    design_matrix = np.column_stack([margins, np.ones(len(margins))])
    coefficients = np.zeros(2)
    for _ in range(50):
        probabilities = _sigmoid(design_matrix @ coefficients)
        hessian = (
            design_matrix.T * probabilities * (1 - probabilities) / class_counts
        ) @ design_matrix + 1e-4 * np.eye(2)
        coefficients += np.linalg.solve(
            hessian, design_matrix.T @ ((targets - probabilities) / class_counts)
        )
    return float(coefficients[0]), float(coefficients[1])


def _split_sentences(tokens: Tokens) -> _Sentences:
    """Split tokens into sentences at ``.``, ``!``, ``?`` or the length limit.

    Consecutive duplicate words are dropped because they add no information.
    """
    words, text_ids = _join_spaced_letters(tokens)
    keep_mask = run_starts(text_ids)
    keep_mask[1:] |= pc.not_equal(words[1:], words[:-1]).to_numpy(zero_copy_only=False)
    words = words.filter(keep_mask)
    text_ids = text_ids[keep_mask]
    (data, offsets), is_sentence_start = utf8_bytes(words), run_starts(text_ids)
    is_sentence_start[1:] |= np.isin(data[offsets[1:-1] - 1], _SENTENCE_ENDS)
    positions = np.arange(len(text_ids))
    is_sentence_start |= (
        positions - np.maximum.accumulate(positions * is_sentence_start)
    ) % _MAX_SENTENCE_WORDS == 0
    return _Sentences(
        words, np.cumsum(is_sentence_start) - 1, text_ids[is_sentence_start]
    )


def _join_spaced_letters(words: Tokens) -> Tokens:
    """Merge each run of single-character tokens into one word."""
    (data, offsets), is_single_char = (
        utf8_bytes(words.values),
        pc.utf8_length(words.values).to_numpy() == 1,
    )
    is_word_start = run_starts(words.owners, is_single_char) | ~is_single_char
    return Tokens(
        strings_from_utf8(data, offsets[np.append(is_word_start, True)]),
        words.owners[is_word_start],
    )


def _merge_split_insults(
    words: Tokens, normalized_words: pa.Array, insults: list[bytes]
) -> Tokens:
    """Merge adjacent words in a sentence that spell an insult, and return tokens for the changed texts only.

    Earlier entries in ``insults`` take precedence. Matches must be exact because harmless phrases such as "I did not"
    contain insults as subsequences across word boundaries.
    """
    (data, offsets), (norm_data, norm_offsets) = utf8_bytes(words.values), utf8_bytes(
        normalized_words
    )
    is_sentence_start = run_starts(words.owners)
    is_sentence_start[1:] |= np.isin(data[offsets[1:-1] - 1], _SENTENCE_ENDS)
    sentence_ids = np.cumsum(is_sentence_start)
    nonempty_indices = np.flatnonzero(np.diff(norm_offsets))
    first_bytes, (is_word_start, is_unmerged) = norm_data[
        norm_offsets[nonempty_indices]
    ], np.ones((2, len(is_sentence_start)), bool)
    for insult in filter(None, insults):
        first_indices = nonempty_indices[first_bytes == insult[0]]
        for position, byte in enumerate(insult[1:], 1):
            first_indices = first_indices[
                norm_data.take(norm_offsets[first_indices] + position, mode="clip")
                == byte
            ]
        end_offsets = norm_offsets[first_indices] + len(insult)
        last_indices = np.searchsorted(norm_offsets[:-1], end_offsets) - 1
        is_split = (
            (last_indices > first_indices)
            & (norm_offsets[last_indices + 1] == end_offsets)
            & (sentence_ids[first_indices] == sentence_ids[last_indices])
        )
        for first, last in zip(first_indices[is_split], last_indices[is_split]):
            if is_unmerged[first : last + 1].all():
                is_unmerged[first : last + 1] = is_word_start[first + 1 : last + 1] = (
                    False
                )
    is_changed = np.isin(
        text_ids := words.owners[is_word_start], words.owners[~is_word_start]
    )
    return Tokens(
        strings_from_utf8(data, offsets[np.append(is_word_start, True)]).filter(
            is_changed
        ),
        text_ids[is_changed],
    )


def _normalize_spelling(words: pa.Array) -> pa.Array:
    return pc.replace_substring_regex(pc.utf8_lower(words), r"[^\pL\pN]+", "")


def _top_positive_indices(values: np.ndarray, k: int) -> np.ndarray:
    """Return the indices of up to ``k`` of the largest positive values."""
    return np.argsort(-values, kind="stable")[: min(k, np.count_nonzero(values))]


def _argmax_by_group(values: np.ndarray, group_ids: np.ndarray) -> np.ndarray:
    """Return the index of the first maximum in each group. ``group_ids`` must be sorted."""
    max_indices = np.flatnonzero(
        values == _max_by_group(values, group_ids, group_ids[-1] + 1)[group_ids]
    )
    return max_indices[run_starts(group_ids[max_indices])]


def _max_by_group(
    values: np.ndarray, group_ids: np.ndarray, n_groups: int
) -> np.ndarray:
    """Return the maximum of each group, or 0 for an empty group. ``group_ids`` must be sorted."""
    maxima = np.zeros(n_groups)
    starts = np.flatnonzero(run_starts(group_ids))
    maxima[group_ids[starts]] = np.maximum.reduceat(values, starts)
    return maxima


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -log_odds))
