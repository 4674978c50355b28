"""Temperature mixing of sources, in DataFrame functions alone.

A source with the share ``p`` of all tokens gets a weight proportional to ``p ** exponent``: 1 leaves the corpus as it
is and 0 makes all sources equal. The exponent is lowered until the weights reach a target entropy or some source would
be repeated too often. Each source's documents are then hashed into blocks, the blocks are permuted afresh for each
epoch, and the source's budget of tokens is spent along that order.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from parcelstar.functions.columns import as_column, alias_columns, sum_preceding
from parcelstar.llm.documents import doc_id, doc_text
from parcelstar.operators.salting import find_hot_keys, lookup_with_hot_keys
from parcelstar.scratch import materialize_as_parquet

# One job weighs all the midpoints that this many halvings could visit.
_HALVINGS_PER_JOB, _BISECTION_JOBS = 6, 4

# The blocks of a source are summed in 2 ** this many slices, so that no window holds them all.
_SLICE_BITS = 12


def word_count() -> Column:
    """A stand-in for a token count: the words between ASCII white space, plus one for the document's end."""
    return F.regexp_count(doc_text(), F.lit(r"[^\x20\x09-\x0D]+")) + 1


def mix_sources(
    documents: DataFrame,
    source: Column | str = "source",
    tokens: Column | str | None = None,
    columns: Sequence[str] = ("*",),
    budget: int | None = None,
    target_entropy: float | None = None,
    max_epochs: float = 4.0,
    block_tokens: int = 1 << 16,
    seed: int = 0,
) -> DataFrame:
    """One row for each time a document is drawn: ``document``, a struct of its ``columns``, and

    - ``n_tokens``, from ``tokens`` or else ``word_count``, and ``source_weight``;
    - ``epoch``: how often the document was drawn before;
    - ``position``, from 0 to 1. In that order the sources are interleaved by their weights throughout.

    See ``source_weights`` for the targets. Each source meets its budget to within half a document, and its documents
    are drawn equally often, give or take one. The result depends on ``seed`` but not on partitioning.

    NULL is a source of its own. A document without a positive count has one token. Repeated rows are separate
    documents. The rows are shuffled once, by block, so a hot source spreads over all tasks.
    """
    count = F.greatest(
        (word_count() if tokens is None else as_column(tokens)).cast("bigint"), F.lit(1)
    )
    rows = documents.select(
        *alias_columns(
            document=F.struct(*columns),
            source=F.struct(as_column(source).alias("name")),
            n_tokens=count,
        ),
        F.xxhash64(doc_id(), doc_text(), F.lit(seed)).alias("draw"),
    )
    sizes = materialize_as_parquet(rows.drop("document"))
    totals = materialize_as_parquet(
        sizes.groupBy("source").agg(
            *alias_columns(documents="count(*)", tokens="sum(n_tokens)")
        )
    )
    sources = compute_source_weights(totals, budget, target_entropy, max_epochs)
    hot = find_hot_keys(totals, ["source"], "documents")

    def in_blocks(some_rows: DataFrame) -> DataFrame:
        block = F.pmod("draw", F.ceil(F.col("tokens") / block_tokens))
        return lookup_with_hot_keys(
            some_rows, sources, ["source"], hot, "draw"
        ).withColumn("block", block)

    blocks = (
        in_blocks(sizes)
        .groupBy("source", "block", "tokens", "budget")
        .agg(F.sum("n_tokens").alias("size"))
    )
    in_block = Window.partitionBy("source", "block").orderBy("draw", "n_tokens")
    placed = in_blocks(rows).withColumn("before", sum_preceding("n_tokens", in_block))
    drawn = placed.join(_permute_blocks(blocks, seed), ["source", "block"])
    middle = F.col("block_start") + F.col("before") + F.col("n_tokens") / 2
    return drawn.where(middle < F.col("budget")).select(
        "document",
        "n_tokens",
        *alias_columns(
            source_weight="weight", epoch="epoch", position=middle / F.col("budget")
        ),
    )


def compute_source_weights(
    totals: DataFrame,
    budget: int | None = None,
    target_entropy: float | None = None,
    max_epochs: float = 4.0,
) -> DataFrame:
    """Add ``exponent``, ``weight`` and ``budget`` to a table with the ``tokens`` of each source.

    ``budget`` is the mixture's size, by default that of the corpus. ``target_entropy`` is in bits, by default nine
    tenths of the way from the corpus to equal weights. No source is given more than ``max_epochs`` times its tokens,
    and that limit goes before the target. Raises ``ValueError`` if no weights can keep it.
    """
    count, total = totals.selectExpr("count(*)", "coalesce(sum(tokens), 0)").first()
    budget = total if budget is None else budget
    exponent, scale = 1.0, 1.0
    if count:
        if budget > max_epochs * total:
            raise ValueError(
                f"A budget of {budget} tokens needs more than {max_epochs} epochs of {total} tokens."
            )
        if target_entropy is None:
            target_entropy = 0.1 * _compute_temperature_stats(totals, [1.0])[
                0
            ].entropy + 0.9 * math.log2(count)
        exponent = _bisect_exponent(
            totals,
            lambda at: at.entropy > target_entropy or budget * at.top_rate > max_epochs,
        )
        scale = _compute_temperature_stats(totals, [exponent])[0].scale
    weight = F.pow("tokens", exponent) / scale
    return totals.withColumns(
        {
            "exponent": F.lit(exponent),
            "weight": weight,
            "budget": F.round(weight * budget).cast("bigint"),
        }
    )


def _compute_temperature_stats(
    totals: DataFrame, exponents: Sequence[float]
) -> list[Row]:
    """For each exponent: the weights' divisor, their entropy, and the largest weight per token of any source."""
    raised = totals.select(
        "tokens", F.explode(F.lit(list(exponents))).alias("exponent")
    )
    figures = alias_columns(
        scale="sum(mass)",
        entropy="log2(sum(mass)) - sum(mass * log2(mass)) / sum(mass)",
        top_rate="max(mass / tokens) / sum(mass)",
    )
    return sorted(
        raised.withColumn("mass", F.pow("tokens", "exponent"))
        .groupBy("exponent")
        .agg(*figures)
        .collect()
    )


def _bisect_exponent(totals: DataFrame, is_too_flat: Callable[[Row], bool]) -> float:
    """The smallest exponent up to 1 that isn't too flat. Entropy and repetition both fall as it rises."""
    low, high, steps = 0.0, 1.0, 1 << _HALVINGS_PER_JOB
    for _ in range(_BISECTION_JOBS):
        midpoints = [low + (high - low) * step / steps for step in range(1, steps)]
        figures = {
            row.exponent: row for row in _compute_temperature_stats(totals, midpoints)
        }
        for _ in range(_HALVINGS_PER_JOB):
            middle = (low + high) / 2
            low, high = (
                (middle, high) if is_too_flat(figures[middle]) else (low, middle)
            )
    return high


def _permute_blocks(blocks: DataFrame, seed: int) -> DataFrame:
    """Each block in each ``epoch`` that the budget reaches, with ``block_start``: the source's tokens before it."""
    epochs = F.explode(
        F.sequence(F.lit(0), F.expr("int(greatest(budget - 1, 0) DIV tokens)"))
    )
    ranked = materialize_as_parquet(
        blocks.withColumn("epoch", epochs)
        .withColumn("rank", F.xxhash64("source", "block", "epoch", F.lit(seed)))
        .withColumn("slice", F.shiftright("rank", 64 - _SLICE_BITS))
    )
    by_slice = ["source", "epoch", "slice"]
    in_epoch = Window.partitionBy("source", "epoch").orderBy("slice")
    in_slice = Window.partitionBy(*by_slice).orderBy("rank", "block")
    slices = ranked.groupBy(*by_slice).agg(F.sum("size").alias("size"))
    slices = slices.select(
        *by_slice, sum_preceding("size", in_epoch).alias("slice_start")
    )
    start = F.expr("epoch * tokens + slice_start") + sum_preceding("size", in_slice)
    started = ranked.join(slices, by_slice).withColumn("block_start", start)
    return started.where("block_start < budget").select(
        "source", "block", "epoch", "block_start"
    )
