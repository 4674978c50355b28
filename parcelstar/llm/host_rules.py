"""Rule-based quality filtering at the document and host level.

Each document is checked against a set of rules. Failures are aggregated by host, and each host's failure rate is shrunk
towards a beta prior estimated from all hosts, so a few bad pages don't get a host with little data rejected.
If a host fails far more often than the corpus, all its documents are dropped, including those that passed the rules.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcelstar.functions.columns import as_column, alias_columns
from parcelstar.llm.batches import (
    Batches,
    Columns,
    split_batches,
    map_batches,
    split_words,
    utf8_bytes,
)
from parcelstar.llm.documents import DOC_KEY_TYPE, doc_key, doc_text, drop_documents
from parcelstar.operators.salting import salted_lookup
from parcelstar.scratch import materialize_as_parquet

SIGNALS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_capitals",
    "n_stutters",
)

# Each rule is a SQL predicate over the signals that is true when a document fails.
DEFAULT_RULES = {
    "too_short": "n_words < 20",
    "repeated_passages": "100 * n_repeat_words > 30 * n_words",
    "repeated_lines": "n_dup_lines >= 5 AND 20 * n_dup_lines > n_words",
    "stuttering": "100 * n_stutters > 30 * n_words",
    "symbols": "100 * n_symbols > 25 * n_words",
    "capitals": "100 * n_capitals > 40 * word_chars",
    "word_length": "word_chars < 2 * n_words OR word_chars > 20 * n_words",
}

_SYMBOLS = b"#*$%&|<>"
_WINDOW_WORDS = 8

# Bounds on the prior strength, in documents. The minimum applies when hosts pass or fail all their documents, and the
# maximum when failure rates don't vary between hosts.
_MIN_STRENGTH, _MAX_STRENGTH = 2.0, 1000.0


class BetaPrior(NamedTuple):
    """A beta prior over failure rates: ``strength`` is alpha + beta, and ``mean`` is alpha / (alpha + beta)."""

    mean: float
    strength: float


def extract_host(url: Column | str) -> Column:
    """Return the lowercase host of a URL without the ``www.`` prefix, or NULL if it has no host."""
    return F.regexp_replace(
        F.lower(F.try_parse_url(as_column(url), F.lit("HOST"))), r"^www\.", ""
    )


def evaluate_document_quality(
    documents: DataFrame,
    host: Column | str = "source",
    rules: Mapping[str, str] = DEFAULT_RULES,
    min_relative_pass_rate: float = 0.5,
) -> DataFrame:
    """Return ``doc_key``, ``host``, the signals, ``failed_rules``, the host-level result and ``kept`` for each row.

    A host is rejected if its smoothed pass rate is below ``min_relative_pass_rate`` times the corpus pass rate. A
    document is kept if it passes every rule and its host is not rejected. Documents with a NULL host are evaluated on
    the rules alone, and empty documents fail as too short. Duplicate rows are counted once per occurrence.
    """
    failed = F.array_compact(
        F.array(*(F.when(F.expr(rule), name) for name, rule in rules.items()))
    )
    signals = materialize_as_parquet(
        compute_text_signals(documents, host).withColumn(
            "failed_rules", failed.cast("array<string>")
        )
    )
    counts = alias_columns(
        documents="count(*)", failures="count_if(size(failed_rules) > 0)"
    )
    hosts = evaluate_host_quality(
        materialize_as_parquet(signals.groupBy("host").agg(*counts)),
        min_relative_pass_rate,
    )
    joined = salted_lookup(
        signals, hosts.drop("failures"), ["host"], "documents", "doc_key"
    )
    return joined.withColumn(
        "kept", F.expr("size(failed_rules) = 0 AND NOT host_rejected")
    )


def drop_low_quality(documents: DataFrame, **options: object) -> DataFrame:
    """Drop the rows rejected by ``evaluate_document_quality``, preserving all input columns."""
    return drop_documents(
        documents, evaluate_document_quality(documents, **options).where("NOT kept")
    )


def evaluate_host_quality(hosts: DataFrame, min_relative_pass_rate: float) -> DataFrame:
    """Add ``host_failure_rate`` (the posterior mean) and ``host_rejected`` to per-host document and failure counts."""
    prior = estimate_prior(hosts.where("host IS NOT NULL"))
    posterior_mean = (F.col("failures") + prior.mean * prior.strength) / (
        F.col("documents") + prior.strength
    )
    failure_rate = F.when(F.col("host").isNotNull(), posterior_mean)
    is_rejected = F.coalesce(
        1 - failure_rate < min_relative_pass_rate * (1 - prior.mean), F.lit(False)
    )
    return hosts.withColumns(
        {"host_failure_rate": failure_rate, "host_rejected": is_rejected}
    )


def estimate_prior(hosts: DataFrame) -> BetaPrior:
    """Estimate the beta-binomial prior by the method of moments for unequal sample sizes (Kleinman, JASA 1973).

    The overdispersion of the hosts' failure rates gives the intraclass correlation, 1 / (strength + 1).
    """
    n_hosts, n_documents, n_failures, squared_sizes, weighted_squares = (
        hosts.selectExpr(
            "count(*)",
            "sum(documents)",
            "sum(failures)",
            "sum(pow(documents, 2))",
            "sum(pow(failures, 2) / documents)",
        ).first()
    )
    if not n_hosts:
        return BetaPrior(0.0, _MAX_STRENGTH)
    mean = n_failures / n_documents
    variance = mean * (1 - mean)
    size_factor = n_documents - squared_sizes / n_documents - (n_hosts - 1)
    overdispersion = weighted_squares - n_failures * mean - (n_hosts - 1) * variance
    if min(variance, size_factor, overdispersion) <= 0:
        return BetaPrior(mean, _MAX_STRENGTH)
    return BetaPrior(
        mean,
        min(
            max(variance * size_factor / overdispersion - 1, _MIN_STRENGTH),
            _MAX_STRENGTH,
        ),
    )


def compute_text_signals(
    documents: DataFrame, host: Column | str = "source"
) -> DataFrame:
    """Return ``doc_key``, ``host`` and the following counts over each full text, splitting words on ASCII whitespace:

    - ``n_words``: words; ``word_chars``: code points in those words;
    - ``n_symbols``: the characters ``#*$%&|<>``; ``n_capitals``: the letters A to Z;
    - ``n_dup_lines``: non-blank lines that duplicate an earlier line;
    - ``n_repeat_words``: words in an 8-word window that occurs more than once;
    - ``n_stutters``: words identical to the preceding word.
    """

    def compute_signals(batches: Batches) -> Iterator[Columns]:
        for chunk in split_batches(batches):
            yield {
                "doc_key": chunk["doc_key"],
                "host": chunk["host"],
                **_compute_batch_signals(chunk["text"]),
            }

    rows = documents.select(
        doc_key(), as_column(host).cast("string").alias("host"), doc_text()
    )
    signal_schema = ", ".join(f"{name} bigint" for name in SIGNALS)
    return map_batches(
        rows, compute_signals, f"doc_key {DOC_KEY_TYPE}, host string, {signal_schema}"
    )


def _compute_batch_signals(texts: pa.Array) -> Columns:
    (words, text_indices), (data, offsets) = split_words(texts), utf8_bytes(texts)
    word_ids = _rank_pairs(text_indices, pc.dictionary_encode(words).indices.to_numpy())

    def count_per_text(
        indices: np.ndarray, weights: np.ndarray | None = None
    ) -> np.ndarray:
        return np.bincount(indices, weights, len(texts)).astype(np.int64)

    def count_bytes(mask: np.ndarray) -> np.ndarray:
        return np.diff(np.searchsorted(np.flatnonzero(mask), offsets))

    return {
        "n_words": count_per_text(text_indices),
        "word_chars": count_per_text(text_indices, pc.utf8_length(words).to_numpy()),
        "n_symbols": count_bytes(
            np.logical_or.reduce([data == symbol for symbol in _SYMBOLS])
        ),
        "n_capitals": count_bytes((data >= ord("A")) & (data <= ord("Z"))),
        "n_dup_lines": [
            _count_repeated_lines(text)
            for text in texts.cast(pa.large_binary()).to_pylist()
        ],
        "n_repeat_words": count_per_text(text_indices[_in_repeated_window(word_ids)]),
        "n_stutters": count_per_text(text_indices[1:][word_ids[1:] == word_ids[:-1]]),
    }


def _count_repeated_lines(text: bytes) -> int:
    lines = [line for line in text.split(b"\n") if line.strip()]
    return len(lines) - len(set(lines))


def _in_repeated_window(ranks: np.ndarray) -> np.ndarray:
    """Return a mask of the words in repeated windows, using prefix doubling to compare windows exactly.

    Ranks are never shared between texts, so a window that spans two texts is always unique.
    """
    covered = np.zeros(len(ranks), bool)
    for level in range(_WINDOW_WORDS.bit_length() - 1):
        ranks = _rank_pairs(ranks[: -(1 << level)], ranks[1 << level :])
    is_repeated = np.bincount(ranks)[ranks] > 1
    for shift in range(_WINDOW_WORDS):
        covered[shift : shift + len(is_repeated)] |= is_repeated
    return covered


def _rank_pairs(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    return pc.dictionary_encode(
        pa.array(first.astype(np.int64) << 32 | second)
    ).indices.to_numpy()
