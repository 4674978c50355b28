"""Store token ids in ORC files, sorted by document id.

A store is a directory with two ORC tables. ``tokens`` has one file per shard, each covering a range of document ids.
Its integers are run-length encoded (RLE v2), and the id column has min/max statistics for each file, stripe and row
group, and a Bloom filter for each row group. ``shards`` has one row per file and is written last, so a partially
written store cannot be read. Spark reads the stripes of a file in parallel and pushes down filters on ``doc_id``.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from itertools import accumulate, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelstar.llm.batches import (
    CHUNK_BYTES,
    Batches,
    Columns,
    split_batches,
    map_batches,
)
from parcelstar.llm.documents import doc_id, doc_text
from parcelstar.llm.tokenizing import TextEncoder
from parcelstar.operators.joins import broadcast_if_small

_ENCODED_SCHEMA = (
    "doc_id bigint, start_in_shard bigint, n_tokens bigint, token_ids array<int>"
)
_TOKENS_SCHEMA = f"{_ENCODED_SCHEMA}, shard int"
_SHARDS_SCHEMA = "shard int, first_doc_id bigint, last_doc_id bigint, documents bigint, tokens bigint, start bigint"


def write_tokens(
    documents: DataFrame,
    store_dir: str,
    tokenizer_path: str,
    end_id: int,
    stripe_bytes: int = 16 << 20,
    row_group_rows: int = 1000,
    bloom_filter_fpp: float = 0.01,
) -> None:
    """Tokenize each text in full, append ``end_id`` and write a new store. Raises if ``store_dir`` already has one.

    Every row is written, including duplicates; an empty text produces only ``end_id``. NULL ids sort first, and rows
    with equal ids are ordered by a hash of their text. ``tokenizer_path`` only needs to be readable on the driver.
    """
    encoder = TextEncoder(Path(tokenizer_path).read_text(encoding="utf-8"))

    def encode_batches(batches: Batches) -> Iterator[Columns]:
        encode_texts, tokens_written = encoder.open(), 0
        for chunk in split_batches(batches, max_bytes=3 * CHUNK_BYTES):
            ids, offsets = encode_texts(chunk["text"])
            ids = np.insert(ids, offsets[1:], end_id)
            offsets = offsets + np.arange(len(offsets))
            yield {
                "doc_id": chunk["doc_id"],
                "start_in_shard": tokens_written + offsets[:-1],
                "n_tokens": np.diff(offsets),
                "token_ids": pa.ListArray.from_arrays(offsets.astype(np.int32), ids),
            }
            tokens_written += len(ids)

    # The text hash lets range partitioning split large groups of duplicate or NULL ids, avoiding skew.
    sort_keys = ["doc_id", F.xxhash64("text")]
    sorted_documents = (
        documents.select(doc_id(), doc_text())
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
    )
    orc_options = {
        "orc.write.format": "0.12",
        "orc.stripe.size": stripe_bytes,
        "orc.rows.between.memory.checks": row_group_rows,
        "orc.row.index.stride": row_group_rows,
        "orc.bloom.filter.columns": "doc_id",
        "orc.bloom.filter.fpp": bloom_filter_fpp,
    }
    encoded = map_batches(sorted_documents, encode_batches, _ENCODED_SCHEMA).withColumn(
        "shard", F.spark_partition_id()
    )
    encoded.write.options(**orc_options).orc(f"{store_dir}/tokens", compression="zstd")
    _describe_shards(documents.sparkSession, store_dir).write.orc(f"{store_dir}/shards")


def read_tokens(spark: SparkSession, store_dir: str) -> DataFrame:
    """Read a store as rows of ``doc_id``, ``start`` (global token offset), ``n_tokens`` and ``token_ids``."""
    shards = broadcast_if_small(read_shards(spark, store_dir).select("shard", "start"))
    joined = _read_files(spark, store_dir).join(shards, "shard")
    return joined.selectExpr(
        "doc_id", "start + start_in_shard AS start", "n_tokens", "token_ids"
    )


def read_shards(spark: SparkSession, store_dir: str) -> DataFrame:
    """Read the shard metadata: one row per file, with its document id range and global token offset."""
    return spark.read.schema(_SHARDS_SCHEMA).orc(f"{store_dir}/shards")


def token_checksums(tokens: DataFrame) -> DataFrame:
    """Replace the token ids in ``read_tokens`` rows with their count and their CRC-32 as little-endian int32 values."""

    def compute_checksums(batches: Batches) -> Iterator[Columns]:
        for batch in batches:
            offsets = batch["token_ids"].offsets.to_numpy()
            ids = batch["token_ids"].values.to_numpy().astype("<i4", copy=False)
            yield {
                "doc_id": batch["doc_id"],
                "start": batch["start"],
                "n_tokens": np.diff(offsets),
                "ids_crc32": [
                    zlib.crc32(ids[start:stop])
                    for start, stop in pairwise(offsets.tolist())
                ],
            }

    rows = tokens.select("doc_id", "start", "token_ids")
    return map_batches(
        rows,
        compute_checksums,
        "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint",
    )


def _read_files(spark: SparkSession, store_dir: str) -> DataFrame:
    return spark.read.schema(_TOKENS_SCHEMA).orc(f"{store_dir}/tokens")


def _describe_shards(spark: SparkSession, store_dir: str) -> DataFrame:
    """Compute the shard metadata. Only one row per file is collected to the driver."""
    by_shard = _read_files(spark, store_dir).groupBy("shard")
    shards = sorted(
        by_shard.agg(
            F.min("doc_id"), F.max("doc_id"), F.count("*"), F.sum("n_tokens")
        ).collect()
    )
    starts = accumulate((n_tokens for *_, n_tokens in shards), initial=0)
    rows = [(*shard, start) for shard, start in zip(shards, starts)]
    return spark.createDataFrame(rows, _SHARDS_SCHEMA).repartition(1)
