"""Link 64-bit fingerprints within a small Hamming distance, using exact search.

When their bits are split into ``radius + 2`` bands, two such fingerprints agree on at least two bands, so they share a
bucket in one of a few hash tables. Oversized buckets are split in the same way on their unmasked bits until none
exceeds the size limit. Within a bucket, each fingerprint is compared with 64 others at a time using bit planes.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelstar.llm.batches import (
    Batches,
    Columns,
    expand_runs,
    map_batches,
    run_starts,
    chunk_ranges,
)
from parcelstar.operators.joins import broadcast_if_small
from parcelstar.scratch import materialize_as_parquet

_BITS = 64
_ALL_LANES = np.uint64(2**_BITS - 1)
_BUCKET_KEY = ["mask", "bucket"]

# Fingerprint-to-block comparisons per batch, and how often blocks with no active lanes are pruned.
_COMPARISON_BATCH_SIZE = 1 << 14
_PLANES_BETWEEN_CHECKS = 8


def find_hamming_edges(
    fingerprints: DataFrame, radius: int, max_bucket: int = 4096
) -> DataFrame:
    """Return edges ``a``, ``b`` with the same connectivity as all distinct ``fingerprint`` pairs within ``radius``.

    Each task reduces its pairs to a spanning forest, so the edge count is linear in a near-duplicate cluster's size.
    ``max_bucket`` limits the work per bucket and does not affect the connected components.
    """
    if not 0 <= radius <= _BITS - 2 or max_bucket < 2**radius:
        raise ValueError(
            "The radius must be from 0 to 62, and a bucket must hold at least 2 ** radius fingerprints."
        )

    def find_partition_edges(batches: Batches) -> Iterator[Columns]:
        for batch in _align_batches_to_buckets(batches):
            values = batch["fingerprint"].to_numpy()
            roots = np.arange(len(values))
            for left, right in find_pairs_within_radius(
                values.view(np.uint64), _bucket_starts(batch), radius
            ):
                _union_pairs(roots, left, right)
            has_parent = roots != np.arange(len(values))
            yield {"a": values[roots[has_parent]], "b": values[has_parent]}

    buckets = _bounded_buckets(fingerprints, radius, max_bucket)
    sorted_buckets = buckets.repartition(*_BUCKET_KEY).sortWithinPartitions(
        *_BUCKET_KEY, "fingerprint"
    )
    return map_batches(sorted_buckets, find_partition_edges, "a bigint, b bigint")


def find_pairs_within_radius(
    values: np.ndarray, is_start: np.ndarray, radius: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the indices of all same-bucket pairs within ``radius``, in batches of bounded size."""
    planes = _bit_planes(values)
    first = np.arange(1, len(values) + 1)
    last = (
        np.append(np.flatnonzero(is_start)[1:], len(values))[np.cumsum(is_start) - 1]
        - 1
    )
    n_blocks = np.where(first <= last, last // _BITS - first // _BITS + 1, 0)
    for start, stop in chunk_ranges(n_blocks, _COMPARISON_BATCH_SIZE):
        queries, block_offsets = expand_runs(n_blocks[start:stop])
        queries += start
        blocks = first[queries] // _BITS + block_offsets
        skipped_low = np.maximum(first[queries] - blocks * _BITS, 0).astype(np.uint64)
        skipped_high = np.maximum((blocks + 1) * _BITS - 1 - last[queries], 0).astype(
            np.uint64
        )
        lanes = (_ALL_LANES << skipped_low) & (_ALL_LANES >> skipped_high)
        match_indices, lanes = _lanes_within_radius(
            planes, values[queries], blocks, lanes, radius
        )
        rows, lane_indices = np.nonzero(_unpack_bits(lanes))
        yield queries[match_indices][rows], blocks[match_indices][
            rows
        ] * _BITS + lane_indices


def _bit_planes(values: np.ndarray) -> np.ndarray:
    """Transpose values into bit planes. Row ``p`` holds bit ``p`` of all values, 64 per word and one per lane."""
    padded = np.pad(values, (0, -len(values) % _BITS))
    return np.ascontiguousarray(
        np.packbits(_unpack_bits(padded).T, axis=1, bitorder="little")
    ).view("<u8")


def _unpack_bits(words: np.ndarray) -> np.ndarray:
    return np.unpackbits(
        words.astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little"
    )


def _lanes_within_radius(
    planes: np.ndarray,
    queries: np.ndarray,
    blocks: np.ndarray,
    lanes: np.ndarray,
    radius: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of comparisons with any of the given lanes within ``radius``, and masks of those lanes.

    Each lane counts its differing bits in a vertical counter, preset to overflow as soon as the radius is exceeded. A
    carry-save adder processes two planes at a time, and a block is pruned once all its lanes have overflowed.
    """
    counter_bits = max(radius.bit_length(), 1)
    preset = 2**counter_bits - 1 - radius
    counters = np.stack(
        [
            np.full(len(queries), _ALL_LANES * (preset >> digit & 1))
            for digit in range(counter_bits)
        ]
    )
    active_indices = np.arange(len(queries))
    for plane in range(0, _BITS, 2):
        low_diff, high_diff = (
            planes[bit][blocks] ^ (queries >> bit & 1) * _ALL_LANES
            for bit in (plane, plane + 1)
        )
        partial_sum = low_diff ^ high_diff
        carry = low_diff & high_diff | counters[0] & partial_sum
        counters[0] ^= partial_sum
        for digit in range(1, counter_bits):
            counters[digit], carry = counters[digit] ^ carry, counters[digit] & carry
        lanes = lanes & ~carry
        if (plane + 2) % _PLANES_BETWEEN_CHECKS == 0:
            remaining = np.flatnonzero(lanes)
            active_indices, queries, blocks = (
                active_indices[remaining],
                queries[remaining],
                blocks[remaining],
            )
            lanes = lanes[remaining]
            counters = counters[:, remaining]
            if not len(active_indices):
                break
    return active_indices, lanes


def _union_pairs(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Merge each pair's union-find sets in place, so ``roots`` maps every element to its set's smallest member."""
    while (is_unmerged := roots[left] != roots[right]).any():
        left = roots[left[is_unmerged]]
        right = roots[right[is_unmerged]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while (roots[roots] != roots).any():
            roots[:] = roots[roots]


def _bounded_buckets(
    fingerprints: DataFrame, radius: int, max_bucket: int
) -> DataFrame:
    """Assign fingerprints to size-limited buckets. Return ``fingerprint``, ``mask`` and ``bucket`` (the masked bits)."""
    spark, masks, bounded_dfs = (
        fingerprints.sparkSession,
        _extend_mask(0, radius, 2),
        [],
    )
    df = fingerprints.select(
        "fingerprint", F.explode(F.lit(masks).cast("array<bigint>")).alias("mask")
    )
    while True:
        df = df.withColumn("bucket", F.expr("fingerprint & mask"))
        oversized_keys = materialize_as_parquet(
            df.groupBy(*_BUCKET_KEY)
            .count()
            .where(F.col("count") > max_bucket)
            .drop("count")
        )
        masks = [mask for (mask,) in oversized_keys.select("mask").distinct().collect()]
        if not masks:
            return reduce(DataFrame.unionByName, bounded_dfs, df)
        oversized_keys = broadcast_if_small(oversized_keys)
        bounded_dfs.append(df.join(oversized_keys, _BUCKET_KEY, "anti"))
        extended_masks = [(mask, _extend_mask(mask, radius, 1)) for mask in masks]
        mask_lookup = broadcast_if_small(
            spark.createDataFrame(extended_masks, "mask bigint, wider array<bigint>")
        )
        oversized_df = df.join(oversized_keys, _BUCKET_KEY, "semi").join(
            mask_lookup, "mask"
        )
        df = materialize_as_parquet(
            oversized_df.select("fingerprint", F.explode("wider").alias("mask"))
        )


def _extend_mask(mask: int, radius: int, bands_per_mask: int) -> list[int]:
    """Return extended masks such that two values within ``radius`` that agree under ``mask`` agree under at least one."""
    free_bits = [bit for bit in range(_BITS) if not mask >> bit & 1]
    bands = [
        sum(1 << bit for bit in free_bits[start :: radius + bands_per_mask])
        for start in range(radius + bands_per_mask)
    ]
    unsigned_masks = [
        mask % 2**_BITS | sum(selected_bands)
        for selected_bands in combinations(bands, bands_per_mask)
    ]
    return np.array(unsigned_masks, np.uint64).view(np.int64).tolist()


def _bucket_starts(batch: pa.RecordBatch) -> np.ndarray:
    return run_starts(*(batch[name].to_numpy() for name in _BUCKET_KEY))


def _align_batches_to_buckets(batches: Batches) -> Batches:
    """Rechunk sorted batches at bucket boundaries, so that no bucket spans two batches."""
    pending: list[pa.RecordBatch] = []
    for batch in batches:
        combined = pa.concat_batches([*pending, batch])
        last_bucket_start = np.flatnonzero(_bucket_starts(combined))[-1]
        pending = [combined.slice(last_bucket_start)]
        if last_bucket_start:
            yield combined.slice(0, last_bucket_start)
    yield from pending
