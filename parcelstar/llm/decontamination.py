"""Detect benchmark items in a corpus, including paraphrases, using latent semantic retrieval and exact verification.

1. Documents and items are split into overlapping passages and converted to TF-IDF vectors, using frequencies from the
   whole corpus.
2. A distributed randomised SVD of all item and corpus passages gives a latent space. One scan reduces the corpus
   passages to a small matrix sketch, so the SVD passes do not have to reread them.
3. Every document passage is compared with every item passage by cosine similarity in that space. A quote may cover
   too little of a passage to score highly, so passages that share a long run of words are also candidates.
4. A candidate is a leak if its surrounding text has a large enough common subsequence with the item's passage, quotes
   a long run of it, or contains the answer and enough of the passage's words in any order. A short question only
   matches together with its answer.

Only the benchmark's vocabulary and latent vectors are sent to the tasks. The corpus is scanned but not shuffled. A
large benchmark is split into blocks of bounded size, each with its own latent space, and many blocks share each scan.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelstar.functions.columns import alias_columns
from parcelstar.llm.batches import (
    Batches,
    Columns,
    split_batches,
    map_batches,
    sizes_to_offsets,
)
from parcelstar.llm.documents import DOC_KEY_TYPE, doc_key, doc_text, drop_documents
from parcelstar.llm.low_rank import (
    SparseRows,
    sketch_matrices,
    leading_basis,
    randomised_svd,
)
from parcelstar.llm.passages import PASSAGE_WORDS, Passages, split_normalized_words
from parcelstar.llm.quotes import QuoteLookup
from parcelstar.scratch import removing_scratch_tables, materialize_as_parquet

_MATCH_COLUMNS = (
    "cosine double, lcs_share double, word_share double, answer_found boolean"
)
_LEAK_SCHEMA = f"doc_key {DOC_KEY_TYPE}, item_id bigint, {_MATCH_COLUMNS}"
_MATRIX_SCHEMA = "columns array<int>, values array<double>"
_PASSAGE_BATCH_SIZE = 512
_VALUES_PER_FIT_TASK = 150_000

# Number of context words included on each side when verifying a candidate.
_NEARBY_WORDS = PASSAGE_WORDS // 2

# An item without an answer is treated as a completion task, with this many trailing words as its answer.
_ENDING_WORDS = 6


@dataclass(frozen=True)
class LeakSearchConfig:
    """Leak search settings. A share is a fraction of a passage's words, weighted by inverse document frequency."""

    # Number of latent dimensions.
    rank: int = 128
    # Minimum cosine similarity for a candidate. Scaled down for short items, which cover only part of a passage.
    min_cosine: float = 0.32
    # Leak thresholds: in-order (LCS) overlap suffices on its own, while unordered overlap also requires the answer.
    min_lcs_share: float = 0.6
    min_word_share: float = 0.6
    min_answer_share: float = 0.7
    # Minimum number of matched words across a question and its provided answer, unless both are quoted in full.
    min_words: int = 6
    # This many consecutive matching words count as a leak on their own.
    quoted_words: int = 13
    # Approximate bytes of benchmark text per latent space. Going well above one kilobyte per dimension does not
    # reduce recall, but produces many false-positive candidates.
    block_bytes: int = 96 << 10
    # Number of blocks sent to the tasks together. Each takes a few megabytes once indexed.
    blocks_per_scan: int = 16


def find_leaks(
    documents: DataFrame,
    benchmark: DataFrame,
    search: LeakSearchConfig = LeakSearchConfig(),
) -> DataFrame:
    """Return one row per document and leaked item, with ``doc_key``, ``item_id`` and the metrics of the best match.

    ``benchmark`` has ``item_id``, ``text`` and optionally ``answer``. The metrics are ``cosine``, ``lcs_share``,
    ``word_share`` and ``answer_found``. Matching ignores case and punctuation. Empty and NULL texts never match, and
    duplicate rows in either input produce a single output row.
    """
    answer = doc_text("answer") if "answer" in benchmark.columns else F.lit("")
    items = benchmark.select(
        F.col("item_id").cast("bigint"), doc_text(), answer.alias("answer")
    ).distinct()
    total_bytes = items.selectExpr(
        "coalesce(sum(octet_length(text) + octet_length(answer) + 8), 0)"
    ).first()[0]
    n_blocks = math.ceil(total_bytes / search.block_bytes)
    corpus = documents.select(doc_key(), doc_text())
    leak_dfs = [documents.sparkSession.createDataFrame([], _LEAK_SCHEMA).limit(0)]
    for first_block in range(0, n_blocks, search.blocks_per_scan):
        blocks = _collect_blocks(
            items, n_blocks, first_block, first_block + search.blocks_per_scan - 1
        )
        vocabulary = _build_vocabulary(blocks)
        if indexes := _build_indexes(corpus, blocks, vocabulary, search):
            leak_dfs.append(
                materialize_as_parquet(
                    map_batches(
                        corpus,
                        partial(_search_indexes, vocabulary, indexes),
                        _LEAK_SCHEMA,
                    )
                )
            )
    return reduce(DataFrame.union, leak_dfs).dropDuplicates(["doc_key", "item_id"])


def flag_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    search: LeakSearchConfig = LeakSearchConfig(),
) -> DataFrame:
    """Return ``doc_id``, ``contaminated``, ``n_items`` and the best ``find_leaks`` match (or NULLs) for every row."""
    leaks = find_leaks(documents, benchmark, search)
    best_match = F.max_by(
        F.struct(*leaks.columns[1:]), F.struct("lcs_share", F.bitwise_not("item_id"))
    )
    summary = leaks.groupBy("doc_key").agg(
        *alias_columns(n_items="count(*)", best=best_match)
    )
    flagged = documents.select(doc_key()).join(summary, "doc_key", "left")
    flag_columns = alias_columns(
        contaminated="best IS NOT NULL", n_items="nvl(n_items, 0)"
    )
    return flagged.select("doc_key.doc_id", *flag_columns, "best.*")


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    search: LeakSearchConfig = LeakSearchConfig(),
) -> DataFrame:
    """Drop the rows in which ``find_leaks`` detects a leak, preserving all columns."""
    return drop_documents(documents, find_leaks(documents, benchmark, search))


def weighted_lcs(match_matrix: np.ndarray, weights: np.ndarray) -> float:
    """Return the maximum weight of a common subsequence, given pairwise matches and the first sequence's weights."""
    scores = np.zeros(match_matrix.shape[1] + 1)
    for gains in (match_matrix * weights[:, None])[match_matrix.any(axis=1)]:
        np.maximum.accumulate(
            np.maximum(scores[1:], scores[:-1] + gains), out=scores[1:]
        )
    return float(scores[-1])


@dataclass(frozen=True)
class _BenchmarkIndex:
    """Search index for one benchmark block, sent to the tasks.

    ``own_terms`` maps scan-wide term ids to block-local ids. ``basis`` has one row per local term, scaled by its weight.
    ``answers`` holds an empty array for items without an answer.
    """

    search: LeakSearchConfig
    own_terms: np.ndarray
    weights: np.ndarray
    basis: np.ndarray
    item_ids: pa.Array
    items: Passages
    answers: list[np.ndarray]

    def probes(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the probe matrix, with one column per item passage, and each probe's candidate cosine threshold."""
        embeddings = self.embed(self.items.term_sets())
        lengths = np.minimum(
            np.diff(self.items.bounds)[self.items.texts], PASSAGE_WORDS
        )
        thresholds = (self.search.min_cosine * np.sqrt(lengths / PASSAGE_WORDS)).astype(
            np.float32
        )
        # Projection reduces a vector's norm. Dividing by the squared norm restores a cosine of 1 for an exact copy.
        return (
            embeddings / np.maximum(np.sum(embeddings**2, axis=1, keepdims=True), 1e-12)
        ).T, thresholds

    def quotes(self) -> QuoteLookup:
        """Index the n-grams that bypass the cosine threshold: runs of ``quoted_words`` words, or whole short items."""
        lengths = np.diff(self.items.bounds)
        has_answer = np.array([len(answer) > 0 for answer in self.answers])
        can_leak = has_answer | (
            lengths >= min(self.search.min_words, self.search.quoted_words)
        )
        run_lengths = np.minimum(lengths, self.search.quoted_words) * can_leak
        return QuoteLookup(
            self.items.term_rows(), self.items.other + 1, run_lengths[self.items.texts]
        )

    def best_matches(
        self,
        passages: Passages,
        probes: np.ndarray,
        thresholds: np.ndarray,
        quotes: QuoteLookup,
    ) -> dict[tuple, tuple]:
        """Map each leaked (text index, item index) pair to its best ``check`` result, followed by the cosine."""
        passages = passages.renumbered(self.own_terms)
        best_by_pair = {}
        for start in range(0, len(passages.starts), _PASSAGE_BATCH_SIZE):
            batch_slice = slice(start, start + _PASSAGE_BATCH_SIZE)
            cosines = self.embed(passages.term_sets(batch_slice)) @ probes
            is_candidate = cosines >= thresholds
            for rows, quoted_probes in quotes.pairs(passages.term_rows(batch_slice)):
                is_candidate[rows, quoted_probes] = True
            for row, probe in zip(
                *np.divmod(np.flatnonzero(is_candidate), len(thresholds))
            ):
                if match := self.check(
                    probe, passages.around(start + row, _NEARBY_WORDS)
                ):
                    pair = passages.texts[start + row], self.items.texts[probe]
                    best_by_pair[pair] = max(
                        best_by_pair.get(pair, ()),
                        (*match, min(float(cosines[row, probe]), 1.0)),
                    )
        return best_by_pair

    def embed(self, term_sets: np.ndarray) -> np.ndarray:
        """Project the passages' unit-length TF-IDF vectors into the latent space."""
        embeddings = np.zeros((len(term_sets), self.basis.shape[1]), np.float32)
        for terms in term_sets.T:
            embeddings += self.basis.take(terms, axis=0)
        return embeddings / np.linalg.norm(
            self.weights[term_sets], axis=1, keepdims=True
        )

    def check(
        self, probe: int, context: np.ndarray
    ) -> tuple[float, float, bool] | None:
        """Return ``(lcs_share, word_share, answer_found)`` if ``context`` leaks the item passage, otherwise None."""
        probe_terms = self.items.around(probe)
        item = self.items.texts[probe]
        match_matrix = probe_terms[:, None] == context
        weights = self.weights[probe_terms].astype(float)
        is_present = match_matrix.any(axis=1)
        search = self.search
        word_share = weights[is_present].sum() / weights.sum()
        is_quoted = is_present.sum() >= search.quoted_words and _has_common_run(
            match_matrix, search.quoted_words
        )
        if not is_quoted and word_share < min(
            search.min_word_share, search.min_lcs_share
        ):
            return None
        lcs_share = weighted_lcs(match_matrix, weights) / weights.sum()
        item_answer = self.answers[item]
        item_terms = self.items.terms[
            self.items.bounds[item] : self.items.bounds[item + 1]
        ]
        answer = item_answer if len(item_answer) else item_terms[-_ENDING_WORDS:]
        answer_share = (
            weighted_lcs(answer[:, None] == context, self.weights[answer])
            / self.weights[answer].sum()
        )
        answer_found = bool(answer_share >= search.min_answer_share)
        # A few rare words can dominate a passage's weight, so the unweighted shares must meet the thresholds too.
        lcs_length = weighted_lcs(match_matrix, np.ones(len(probe_terms)))
        n_matched = is_present.sum()
        is_lcs_match = (
            min(lcs_share, lcs_length / len(probe_terms)) >= search.min_lcs_share
        )
        is_answer_match = (
            answer_found
            and min(word_share, n_matched / len(probe_terms)) >= search.min_word_share
        )
        n_missing = search.min_words - n_matched
        if is_quoted or (
            (is_lcs_match or is_answer_match)
            and self.answer_makes_up(n_missing, probe_terms, item_answer, context)
        ):
            return round(lcs_share, 6), round(word_share, 6), answer_found
        return None

    def answer_makes_up(
        self,
        n_missing: int,
        question: np.ndarray,
        answer: np.ndarray,
        context: np.ndarray,
    ) -> bool:
        """Return whether the answer adds ``n_missing`` matched words, or both question and answer are quoted in full.

        The answer may follow or precede the question, and each context word counts towards only one of them. For a
        long answer, only the end adjacent to the question falls within ``context``.
        """
        if n_missing <= 0 or not len(answer):
            return n_missing <= 0

        def compute_lcs_scores(terms: np.ndarray) -> np.ndarray:
            match_matrix = terms[:, None] == context
            return np.array(
                [
                    weighted_lcs(match_matrix, np.ones(len(terms))),
                    weighted_lcs(match_matrix, self.weights[terms]),
                ]
            )

        is_fully_quoted = all(
            _has_common_run(part[:, None] == context, len(part))
            for part in (question, answer)
        )
        prefix = answer[:_NEARBY_WORDS]
        suffix = answer[-_NEARBY_WORDS:]
        for part, combined in (prefix, np.append(question, prefix)), (
            suffix,
            np.append(suffix, question),
        ):
            added_count, added_weight = compute_lcs_scores(
                combined
            ) - compute_lcs_scores(question)
            answer_found = (
                added_weight >= self.search.min_answer_share * self.weights[part].sum()
            )
            if (answer_found and added_count >= n_missing) or (
                is_fully_quoted and added_count == len(answer)
            ):
                return True
        return False


def _has_common_run(match_matrix: np.ndarray, length: int) -> bool:
    while length > 1 and match_matrix.any():
        match_matrix = match_matrix[:-1, :-1] & match_matrix[1:, 1:]
        length = length - 1
    return bool(match_matrix.any())


def _search_indexes(
    vocabulary: pa.Array, indexes: list[_BenchmarkIndex], batches: Batches
) -> Iterator[Columns]:
    """Match documents against every block's index, splitting each text into passages only once."""
    lookups = [(*index.probes(), index.quotes()) for index in indexes]
    for chunk in split_batches(batches):
        passages = Passages.of(chunk["text"], vocabulary)
        for index, lookup in zip(indexes, lookups):
            if matches := index.best_matches(passages, *lookup):
                doc_rows, item_rows = map(np.array, zip(*matches))
                metrics = zip(
                    ("lcs_share", "word_share", "answer_found", "cosine"),
                    zip(*matches.values()),
                )
                yield {
                    "doc_key": chunk["doc_key"].take(doc_rows),
                    "item_id": index.item_ids.take(item_rows),
                    **dict(metrics),
                }


def _collect_blocks(
    items: DataFrame, n_blocks: int, first: int, last: int
) -> list[pa.RecordBatch]:
    """Collect blocks ``first`` to ``last`` (inclusive) to the driver, skipping those whose texts contain no words."""
    bucketed = items.withColumn(
        "block", F.pmod(F.xxhash64(*items.columns), F.lit(n_blocks))
    )
    table = bucketed.where(F.col("block").between(first, last)).toArrow()
    table = table.sort_by([(name, "ascending") for name in items.columns])
    blocks = (
        table.filter(pc.equal(table["block"], block_id)).combine_chunks()
        for block_id in range(first, last + 1)
    )
    return [
        batch
        for block in blocks
        for batch in block.to_batches()
        if len(split_normalized_words(batch["text"]).values)
    ]


def _build_vocabulary(blocks: list[pa.RecordBatch]) -> pa.Array:
    words = [
        split_normalized_words(block[name]).values
        for block in blocks
        for name in ("text", "answer")
    ]
    return pc.unique(pa.chunked_array(words, pa.string()))


@dataclass(frozen=True)
class _WeightedTerms:
    """Vocabulary, term weights and item passages of one block. See ``_BenchmarkIndex`` for ``own_terms``."""

    vocabulary: pa.Array
    own_terms: np.ndarray
    weights: np.ndarray
    items: Passages

    def unit_rows(self, passages: Passages) -> SparseRows:
        """Return unit-length TF-IDF vectors for passages encoded with block-local term ids."""
        values = self.weights[term_sets := passages.term_sets()]
        return term_sets, values / np.linalg.norm(values, axis=1, keepdims=True)

    def item_rows(self) -> SparseRows:
        """Return item passage vectors, downweighting long items so their overlapping passages don't count twice."""
        (term_sets, values), item_indices = self.unit_rows(self.items), self.items.texts
        return (
            term_sets,
            values
            * np.where(
                np.bincount(item_indices)[item_indices] > 1, math.sqrt(0.5), 1.0
            )[:, None],
        )


def _build_indexes(
    corpus: DataFrame,
    blocks: list[pa.RecordBatch],
    vocabulary: pa.Array,
    search: LeakSearchConfig,
) -> list[_BenchmarkIndex]:
    """Build one index per block in two full scans of the corpus. Return an empty list if the corpus has no words."""
    frequencies, n_passages = (
        _passage_frequencies(corpus, vocabulary) if blocks else (None, 0)
    )
    if not n_passages:
        return []
    block_terms = [
        _compute_term_weights(block, vocabulary, frequencies, n_passages)
        for block in blocks
    ]
    sketches = _sketch_corpus(corpus, vocabulary, block_terms, search.rank)
    return [
        _build_index(corpus.sparkSession, *parts, n_passages, search)
        for parts in zip(blocks, block_terms, sketches)
    ]


def _compute_term_weights(
    items: pa.RecordBatch,
    scan_vocabulary: pa.Array,
    counts: np.ndarray,
    n_passages: int,
) -> _WeightedTerms:
    """Compute a block's IDF weights. ``counts`` is the corpus passage frequency of each ``scan_vocabulary`` term."""
    vocabulary = _build_vocabulary([items])
    n_terms = len(vocabulary)
    passages = Passages.of(items["text"], vocabulary)
    local_term_ids = np.append(
        pc.index_in(scan_vocabulary, vocabulary).fill_null(n_terms).to_numpy(), n_terms
    ).astype(np.int32)
    term_sets = passages.term_sets()
    item_counts = np.bincount(term_sets.ravel(), minlength=n_terms)[:n_terms]
    frequencies = (
        counts[pc.index_in(vocabulary, scan_vocabulary).to_numpy()] + item_counts
    )
    idf = np.log1p((n_passages + len(term_sets)) / np.maximum(frequencies, 1))
    # Out-of-vocabulary words only contribute to a passage's norm. They get the median IDF weight.
    weights = np.append(idf, [np.median(idf), 0]).astype(np.float32)
    return _WeightedTerms(vocabulary, local_term_ids, weights, passages)


def _build_index(
    spark: SparkSession,
    items: pa.RecordBatch,
    terms: _WeightedTerms,
    corpus: np.ndarray,
    n_passages: int,
    search: LeakSearchConfig,
) -> _BenchmarkIndex:
    """Build the index for one block. ``corpus`` is the matrix sketch of the ``n_passages`` corpus passages."""
    vectors = _fit_latent_space(spark, terms, corpus, n_passages, search.rank)
    basis = (np.pad(vectors, ((0, 2), (0, 0))) * terms.weights[:, None]).astype(
        np.float32
    )
    answer_passages = Passages.of(items["answer"], terms.vocabulary)
    answers = np.split(answer_passages.terms, answer_passages.bounds[1:-1])
    return _BenchmarkIndex(
        search,
        terms.own_terms,
        terms.weights,
        basis,
        items["item_id"],
        terms.items,
        answers,
    )


def _passage_frequencies(
    corpus: DataFrame, vocabulary: pa.Array
) -> tuple[np.ndarray, int]:
    """Return the number of corpus passages containing each term, and the total number of passages."""
    n_terms = len(vocabulary)

    def count_terms(batches: Batches) -> Iterator[Columns]:
        counts = np.zeros(n_terms + 1, np.int64)
        for chunk in split_batches(batches):
            term_sets = Passages.of(chunk["text"], vocabulary).term_sets()
            counts += np.append(
                np.bincount(term_sets.ravel(), minlength=n_terms)[:n_terms],
                len(term_sets),
            )
        yield {"term": np.flatnonzero(counts), "count": counts[counts > 0]}

    totals = (
        map_batches(corpus.select("text"), count_terms, "term int, count bigint")
        .groupBy("term")
        .sum("count")
        .toArrow()
    )
    counts = np.bincount(totals[0].to_numpy(), totals[1].to_numpy(), n_terms + 1)
    return counts[:n_terms], int(counts[n_terms])


def _sketch_corpus(
    corpus: DataFrame, vocabulary: pa.Array, blocks: list[_WeightedTerms], rank: int
) -> list[np.ndarray]:
    """Compute a small matrix sketch of all passage vectors for each block, exact along the items' directions."""

    def vectorise(batches: Batches) -> Iterator[tuple[int, SparseRows]]:
        for chunk in split_batches(batches):
            passages = Passages.of(chunk["text"], vocabulary)
            for block_index, terms in enumerate(blocks):
                yield block_index, terms.unit_rows(passages.renumbered(terms.own_terms))

    bases = [
        leading_basis(terms.item_rows(), len(terms.vocabulary), rank)
        for terms in blocks
    ]
    return sketch_matrices(corpus.select("text"), vectorise, bases)


def _fit_latent_space(
    spark: SparkSession,
    terms: _WeightedTerms,
    corpus: np.ndarray,
    n_passages: int,
    rank: int,
) -> np.ndarray:
    """Fit the latent basis, capping the corpus's weight at about the items' so that a large corpus cannot dominate."""
    n_terms = len(terms.vocabulary)
    corpus_scale = math.sqrt(min(len(terms.items.starts) / n_passages, 1))

    def to_sparse_table(columns: np.ndarray, values: np.ndarray) -> pa.Table:
        in_vocab = columns < n_terms
        to_lists = partial(
            pa.ListArray.from_arrays,
            sizes_to_offsets(in_vocab.sum(axis=1)).astype(np.int32),
        )
        return pa.table(
            {
                "columns": to_lists(columns[in_vocab].astype(np.int32)),
                "values": to_lists(values[in_vocab]),
            }
        )

    tables = [
        to_sparse_table(np.indices(corpus.shape)[1], corpus * corpus_scale),
        to_sparse_table(*terms.item_rows()),
    ]
    matrix_df = spark.createDataFrame(pa.concat_tables(tables), _MATRIX_SCHEMA)
    with removing_scratch_tables():
        materialized_df = materialize_as_parquet(
            matrix_df.repartition(corpus.size // _VALUES_PER_FIT_TASK + 1)
        )
        singular_values, vectors = randomised_svd(materialized_df, n_terms, rank)
    # Damp components with singular values above 1: many passages share them (e.g. a language), inflating similarity.
    return vectors / np.maximum(singular_values, 1)
