"""Score texts with context-tree weighting (Willems, Shtarkov and Tjalkens, IEEE Trans. Inf. Theory 1995).

Each byte is encoded as eight binary decisions, each with its own context tree over the preceding bytes. A node with
``a`` zeros and ``b`` ones has the Krichevsky-Trofimov probability ``Pe(a, b)``, and the weighted probability
``Pw = (Pe + the product of its children's Pw) / 2``, which mixes all depths at once. The probability of a scored bit
is the factor by which ``Pw`` at the root would change if that bit were appended to the training data.

The trees are stored as tables with one row per node, weighted bottom-up with aggregations and evaluated top-down with
joins. A node has at most 256 children, so there are no hot keys, and no tree has to fit on a single machine.
"""

from __future__ import annotations

import math
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcelstar.functions.columns import alias_columns
from parcelstar.llm.batches import Tokens, utf8_bytes
from parcelstar.llm.unit_tables import UnitTokenizer, count_units, sum_over_units
from parcelstar.scratch import materialize_as_parquet

# This byte never occurs in UTF-8. It serves as both the left padding and the end marker of every text.
_BOUNDARY = 0xFF
_MAX_DEPTH = 6
_NODE_KEY = ["context", "prefix"]


def score_documents(
    documents: DataFrame, is_training: Column, depth: int = 4, **options: int
) -> DataFrame:
    """Return ``doc_key``, ``n_bytes``, ``log10_probability`` and ``bits_per_byte`` for each document.

    The model is trained on all documents where ``is_training`` is true, with contexts of up to ``depth`` bytes.
    The end marker is encoded and counts as a byte, so empty texts also get a score. Without training documents every
    byte costs eight bits. Rows with the same id and text are deduplicated in the output, but each counts in training.
    ``options`` are passed to ``sum_over_units``.
    """
    if not 0 <= depth <= _MAX_DEPTH:
        raise ValueError(f"The depth must be from 0 to {_MAX_DEPTH} bytes.")
    tokenizer = UnitTokenizer(partial(_byte_ngrams, depth=depth), "bigint")
    code_lengths = materialize_as_parquet(
        compute_code_lengths(count_units(documents, tokenizer, is_training), depth)
    )
    return sum_over_units(documents, tokenizer, code_lengths, **options).select(
        "doc_key",
        *alias_columns(
            n_bytes="n_units",
            log10_probability=-F.col("bits") * math.log10(2),
            bits_per_byte="bits / n_units",
        ),
    )


def unigram_baseline(
    documents: DataFrame, is_training: Column, **options: int
) -> DataFrame:
    """Score documents with a word unigram model and add-0.5 smoothing, as a baseline for ``score_documents``.

    Tokens are the ASCII-lowercased words plus one end token. For each document, returns ``doc_key``, ``n_tokens``,
    ``n_known`` (tokens seen in training), ``train_tokens`` and ``base_score`` (the log10 probability).
    """
    tokenizer = UnitTokenizer(_split_words_with_end_token, "string")
    counts = count_units(documents, tokenizer, is_training)
    total_tokens, vocabulary_size = counts.selectExpr(
        "coalesce(sum(count), 0)", "count_if(count > 0)"
    ).first()
    word_scores = counts.selectExpr(
        "unit",
        "occurrences",
        "log10(count + 0.5D) AS mass",
        "double(count > 0) AS known",
    )
    return sum_over_units(documents, tokenizer, word_scores, **options).select(
        "doc_key",
        *alias_columns(
            n_tokens="n_units",
            n_known="bigint(known)",
            train_tokens=F.lit(total_tokens).cast("bigint"),
            base_score=F.col("mass")
            - F.col("n_units") * math.log10(total_tokens + 0.5 * (vocabulary_size + 1)),
        ),
    )


def compute_code_lengths(ngram_counts: DataFrame, depth: int) -> DataFrame:
    """Replace each n-gram's training ``count`` with ``bits``, the code length of its last byte given its context.

    A node is keyed by ``context`` (most recent byte least significant) and ``prefix`` (a 1 followed by the bits of the
    current byte encoded so far). N-grams unseen in training produce zero-count nodes, which predict 0.5.
    """
    decisions = ngram_counts.select(
        "*", F.explode(F.sequence(F.lit(0), F.lit(7))).alias("later")
    ).selectExpr(
        "unit",
        "occurrences",
        "count",
        "shiftright(unit, 8) AS context",
        "int(shiftright(256 + unit % 256, later + 1)) AS prefix",
        "shiftright(unit, later) % 2 = 1 AS is_one",
    )
    bit_counts = alias_columns(
        zeros="sum(if(is_one, 0, count))", ones="sum(if(is_one, count, 0))"
    )
    leaves = decisions.groupBy(*_NODE_KEY).agg(*bit_counts)
    levels = [
        materialize_as_parquet(
            leaves.withColumns(
                {"log_weighted": _log_kt_estimate(), "log_odds": F.lit(math.inf)}
            )
        )
    ]
    for height in range(1, depth + 1):
        levels.append(
            materialize_as_parquet(_build_parent_level(levels[-1], depth - height))
        )
    predictions = levels.pop().select(
        *_NODE_KEY, *_mix_node_prediction(F.lit(0.0), F.lit(0.0), F.lit(1.0))
    )
    for parent_depth, level in enumerate(reversed(levels)):
        parents = predictions.withColumnRenamed("context", "parent")
        joined = level.withColumn(
            "parent", F.col("context") % 256**parent_depth
        ).join(parents, ["parent", "prefix"])
        predictions = joined.select(
            *_NODE_KEY,
            *_mix_node_prediction(F.col("p_zero"), F.col("p_one"), F.col("deeper")),
        )
    by_ngram = decisions.join(predictions, _NODE_KEY).groupBy("unit", "occurrences")
    return by_ngram.agg(*alias_columns(bits="-sum(log2(if(is_one, p_one, p_zero)))"))


def _build_parent_level(children: DataFrame, depth: int) -> DataFrame:
    """Aggregate nodes into their parents. Positive ``log_odds`` favour a node's own estimate over its children's."""
    by_parent = children.groupBy(
        (F.col("context") % 256**depth).alias("context"), "prefix"
    )
    totals = by_parent.agg(
        *alias_columns(
            zeros="sum(zeros)", ones="sum(ones)", log_split="sum(log_weighted)"
        )
    )
    parents = totals.withColumn("log_odds", _log_kt_estimate() - F.col("log_split"))
    log_weighted = F.expr(
        "log_split + greatest(log_odds, 0) + log1p(exp(-abs(log_odds))) - ln(2)"
    )
    return parents.withColumn("log_weighted", log_weighted).drop("log_split")


def _mix_node_prediction(
    p_zero: Column, p_one: Column, subtree_weight: Column
) -> list[Column]:
    """Add a node's prediction to its ancestors'. ``subtree_weight`` is the weight left for it and its descendants."""
    weight = (
        subtree_weight / (1 + F.exp(-F.col("log_odds"))) / F.expr("zeros + ones + 1")
    )
    return alias_columns(
        p_zero=p_zero + weight * (F.col("zeros") + 0.5),
        p_one=p_one + weight * (F.col("ones") + 0.5),
        deeper=subtree_weight / (1 + F.exp("log_odds")),
    )


def _log_kt_estimate() -> Column:
    """Return the natural log of the Krichevsky-Trofimov probability of a node's bits."""
    zeros, ones = F.col("zeros"), F.col("ones")
    return (
        _log_gamma(zeros + 0.5)
        + _log_gamma(ones + 0.5)
        - _log_gamma(zeros + ones + 1.0)
        - math.log(math.pi)
    )


def _log_gamma(value: Column) -> Column:
    """Approximate log-gamma with Stirling's series, shifting the argument by 8 for an error of about 1e-11."""
    shifted = value + 8
    inverse_square = 1 / (shifted * shifted)
    series = (
        1 / 12
        - (1 / 360 - (1 / 1260 - inverse_square / 1680) * inverse_square)
        * inverse_square
    ) / shifted
    rising_factorial = math.prod(
        (value + offset for offset in range(1, 8)), start=value
    )
    return (
        (shifted - 0.5) * F.ln(shifted)
        - shifted
        + math.log(2 * math.pi) / 2
        + series
        - F.ln(rising_factorial)
    )


def _byte_ngrams(texts: pa.Array, depth: int) -> Tokens:
    """Pack each symbol and the ``depth`` preceding symbols into one integer."""
    data, offsets = utf8_bytes(texts)
    lengths = np.diff(offsets) + 1
    symbols = np.insert(
        data, np.concatenate([np.repeat(offsets[:-1], depth), offsets[1:]]), _BOUNDARY
    )
    ngrams = np.zeros((len(symbols), 8), np.uint8)
    for lag in range(min(depth + 1, len(symbols))):
        ngrams[lag:, lag] = symbols[: len(symbols) - lag]
    padding_indices = (offsets[:-1] + np.arange(len(texts)) * (depth + 1))[
        :, None
    ] + np.arange(depth)
    values = np.delete(ngrams.view("<i8").ravel(), padding_indices.ravel())
    return Tokens(pa.array(values), np.repeat(np.arange(len(texts)), lengths))


def _split_words_with_end_token(texts: pa.Array) -> Tokens:
    """Split texts into ASCII-lowercased words. Appending a space yields an empty word that acts as the end token."""
    padded = pc.binary_join_element_wise(
        pc.ascii_lower(texts.cast(pa.string())), "", " "
    )
    return Tokens.of_lists(pc.ascii_split_whitespace(pc.ascii_ltrim_whitespace(padded)))
