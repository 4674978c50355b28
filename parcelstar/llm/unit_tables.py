"""Count text units (tokens such as words or byte n-grams) and sum lookup table values over each text's units.

Both operations support tables of any size, and neither shuffles the texts.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcelstar.functions.columns import alias_columns
from parcelstar.llm.batches import (
    CHUNK_BYTES,
    Batches,
    Columns,
    Tokens,
    split_batches,
    map_batches,
)
from parcelstar.llm.documents import DOC_KEY_TYPE, doc_key, doc_text
from parcelstar.scratch import materialize_as_parquet

# Each task merges its partial counts once they exceed this size, and flushes them if they still exceed half of it.
_PARTIAL_COUNT_BYTES = 32 << 20


class UnitTokenizer(NamedTuple):
    """A tokenization function and the SQL type of the units it produces."""

    split: Callable[[pa.Array], Tokens]
    sql_type: str


def count_units(
    documents: DataFrame, units: UnitTokenizer, is_training: Column
) -> DataFrame:
    """Return each distinct ``unit`` with its ``occurrences`` in all documents and its ``count`` in the training set."""

    def count_partition(batches: Batches) -> Iterator[Columns]:
        partial_counts: list[pa.RecordBatch] = []
        for chunk in split_batches(batches, max_bytes=2 * CHUNK_BYTES):
            for training in (False, True):
                texts = chunk["text"].filter(pc.equal(chunk["training"], training))
                distinct_units, frequencies = pc.value_counts(
                    units.split(texts).values
                ).flatten()
                columns = {
                    "unit": distinct_units,
                    "occurrences": frequencies,
                    "count": frequencies.to_numpy() * training,
                }
                partial_counts.append(pa.record_batch(columns))
            if sum(batch.nbytes for batch in partial_counts) > _PARTIAL_COUNT_BYTES:
                partial_counts = [
                    pa.record_batch(merged := _merge_counts(partial_counts))
                ]
                if 2 * partial_counts[0].nbytes > _PARTIAL_COUNT_BYTES:
                    partial_counts = []
                    yield merged
        if partial_counts:
            yield _merge_counts(partial_counts)

    input_df = documents.select(
        doc_text(), is_training.eqNullSafe(True).alias("training")
    )
    counts = map_batches(
        input_df,
        count_partition,
        f"unit {units.sql_type}, occurrences bigint, count bigint",
    )
    return materialize_as_parquet(
        counts.groupBy("unit").agg(
            *alias_columns(occurrences="sum(occurrences)", count="sum(count)")
        )
    )


def sum_over_units(
    documents: DataFrame,
    units: UnitTokenizer,
    table: DataFrame,
    max_head_bytes: int = 16 << 20,
) -> DataFrame:
    """Return ``doc_key``, ``n_units`` and the sum of each value column over the units of each distinct document.

    ``table`` has ``unit`` and ``occurrences``, as returned by ``count_units``, plus value columns of type double. Its
    most frequent units, up to ``max_head_bytes``, are sent to every task for a map-side lookup. The remaining units
    use a shuffle join, which is not skewed because the hot keys have already been handled.
    """
    value_cols = [name for name in table.columns if name not in ("unit", "occurrences")]
    frequent_units = (
        _select_frequent_units(table, max_head_bytes)
        .select("unit", *value_cols)
        .toArrow()
        .combine_chunks()
    )

    def sum_frequent_units(batches: Batches) -> Iterator[Columns]:
        for chunk in split_batches(batches, max_bytes=2 * CHUNK_BYTES):
            tokens, text_ids = units.split(chunk["text"])
            indices = _lookup_unit_indices(tokens, frequent_units["unit"])
            is_rare = indices == len(frequent_units)
            offsets = np.searchsorted(
                text_ids[is_rare], np.arange(len(chunk) + 1)
            ).astype(np.int32)
            yield {
                "doc_key": chunk["doc_key"],
                "n_units": np.bincount(text_ids, minlength=len(chunk)),
                "rare": pa.ListArray.from_arrays(offsets, tokens.filter(is_rare)),
                **{
                    name: np.bincount(
                        text_ids,
                        np.append(frequent_units[name], 0.0)[indices],
                        len(chunk),
                    )
                    for name in value_cols
                },
            }

    schema = f"doc_key {DOC_KEY_TYPE}, n_units bigint, rare array<{units.sql_type}>"
    schema += "".join(f", {name} double" for name in value_cols)
    mapped_df = map_batches(
        documents.select(doc_key(), doc_text()), sum_frequent_units, schema
    )
    partial_sums = materialize_as_parquet(mapped_df.dropDuplicates(["doc_key"]))
    rare_values = (
        partial_sums.select("doc_key", F.explode("rare").alias("unit"))
        .join(table, "unit")
        .select("doc_key", *value_cols)
    )
    combined_df = partial_sums.drop("rare").unionByName(
        rare_values, allowMissingColumns=True
    )
    return combined_df.groupBy("doc_key").agg(
        *(F.sum(name).alias(name) for name in ("n_units", *value_cols))
    )


def _lookup_unit_indices(units: pa.Array, vocabulary: pa.ChunkedArray) -> np.ndarray:
    """Return each unit's index in ``vocabulary``, or ``len(vocabulary)`` if it is missing.

    The hash table is built from the chunk's units because they are the smaller side.
    """
    encoded = pc.dictionary_encode(units)
    positions = np.full(len(encoded.dictionary) + 1, len(vocabulary))
    positions[pc.index_in(vocabulary, encoded.dictionary).fill_null(-1).to_numpy()] = (
        np.arange(len(vocabulary))
    )
    return positions[encoded.indices.to_numpy()]


def _merge_counts(partial_counts: list[pa.RecordBatch]) -> Columns:
    combined = pa.concat_batches(partial_counts)
    encoded = pc.dictionary_encode(combined["unit"])
    sums = {
        name: np.bincount(encoded.indices, combined[name]).astype(np.int64)
        for name in ("occurrences", "count")
    }
    return {"unit": encoded.dictionary, **sums}


def _select_frequent_units(table: DataFrame, max_bytes: int) -> DataFrame:
    """Select the most frequent units that fit in ``max_bytes``, using the sizes of at most 256 frequency buckets."""
    bucket = F.floor(4 * F.log2("occurrences"))
    row_bytes = F.octet_length(F.col("unit").cast("string")) + 8 * (
        len(table.columns) - 2
    )
    for bucket_id, bucket_bytes in sorted(
        table.groupBy(bucket).agg(F.sum(row_bytes)).collect(), reverse=True
    ):
        max_bytes -= bucket_bytes
        if max_bytes < 0:
            return table.where(bucket > bucket_id)
    return table
