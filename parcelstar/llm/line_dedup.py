"""Corpus-wide line deduplication that finds duplicates without shuffling the text.

Only each line's 128-bit hash, document key and position are shuffled. The hashes are range-partitioned and sorted by
hash, document and position, and each task streams through its partition: the first row for a hash is the line's first
occurrence in the corpus, and the first row for each document increments its document count. Partition boundaries can
fall between any two documents, so a line that appears in a third of them is spread over a third of the tasks.

The result is a run-length encoded bitmap per document, which ``apply_keep_bitmaps`` uses to rebuild the text.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelstar.functions.columns import evaluate_once
from parcelstar.llm.batches import (
    Batches,
    Columns,
    split_batches,
    expand_runs,
    map_batches,
    run_starts,
)
from parcelstar.llm.documents import DOC_KEY_TYPE, doc_key, doc_text
from parcelstar.scratch import checkpointed, materialize_as_parquet

_HASH_COLUMNS = ("hash_high", "hash_low")

LineHash = tuple[int, int]


def build_keep_bitmaps(
    documents: DataFrame,
    min_documents: int = 1,
    keep_first: bool = True,
    min_chars: int = 1,
) -> DataFrame:
    """Return each document's ``doc_key``, ``n_lines`` and ``keep_runs``, the (``start``, ``length``) runs to keep.

    Texts are split on ``\\n``, so an empty text has one line. Lines are compared after trimming ASCII whitespace and
    lowercasing A to Z. A line with at least ``min_chars`` characters after trimming that appears in at least
    ``min_documents`` documents is removed from all of them. With ``keep_first``, its first occurrence by id and
    position is kept; NULL ids sort first. Rows with the same id and text count as one document and produce one row.
    """
    line_hashes = materialize_as_parquet(_hash_lines(documents, min_chars))
    # Checkpoint so that both passes see the same partitions, even after an executor is lost.
    partitioned = checkpointed(
        line_hashes.repartitionByRange(*_HASH_COLUMNS, "doc_key")
        .sortWithinPartitions(*_HASH_COLUMNS, "doc_key", "position")
        .withColumn("range", F.spark_partition_id())
    )
    dropped = _find_duplicate_lines(
        partitioned,
        _find_boundary_duplicates(partitioned, min_documents),
        min_documents,
        keep_first,
    )
    n_lines = (
        F.octet_length(doc_text())
        - F.octet_length(F.replace(doc_text(), F.lit("\n")))
        + 1
    )
    # Add a sentinel position after each document's last line to close its final run.
    gaps = dropped.unionByName(documents.select(doc_key(), n_lines.alias("position")))
    gaps = gaps.groupBy("doc_key").agg(
        F.sort_array(F.collect_set("position")).alias("gaps")
    )
    runs = F.zip_with(
        F.array_prepend("gaps", -1),
        "gaps",
        lambda gap, next_gap: F.struct(
            (gap + 1).alias("start"), (next_gap - gap - 1).alias("length")
        ),
    )
    return gaps.select(
        "doc_key",
        F.array_max("gaps").cast("bigint").alias("n_lines"),
        F.filter(runs, lambda run: run["length"] > 0).alias("keep_runs"),
    )


def apply_keep_bitmaps(documents: DataFrame, bitmaps: DataFrame) -> DataFrame:
    """Filter each row's ``text`` to the lines its bitmap keeps, and add or replace ``n_lines`` and ``n_dropped``."""
    rows = documents.select(
        doc_key(), F.struct("*").withField("text", doc_text()).alias("row")
    )
    kept_lines = evaluate_once(
        F.split("row.text", "\n"),
        lambda lines: F.flatten(
            F.transform(
                "keep_runs", lambda run: F.slice(lines, run["start"] + 1, run["length"])
            )
        ),
    )
    joined = rows.join(bitmaps.hint("shuffle_hash"), "doc_key").select(
        "row", "n_lines", kept_lines.alias("kept")
    )
    row = (
        F.col("row")
        .withField("text", F.array_join("kept", "\n"))
        .withField("n_lines", F.col("n_lines"))
    )
    return joined.select(
        row.withField("n_dropped", F.col("n_lines") - F.size("kept")).alias("row")
    ).select("row.*")


def _hash_lines(documents: DataFrame, min_chars: int) -> DataFrame:
    def hash_lines(batches: Batches) -> Iterator[Columns]:
        for chunk in split_batches(batches):
            lines = pc.split_pattern(pc.ascii_lower(chunk["text"]), "\n")
            doc_indices, positions = expand_runs(pc.list_value_length(lines).to_numpy())
            keys = pc.ascii_trim_whitespace(lines.flatten())
            eligible = pc.utf8_length(keys).to_numpy() >= min_chars
            digests = b"".join(
                map(
                    xxhash.xxh3_128_digest,
                    keys.filter(eligible).cast(pa.large_binary()).to_pylist(),
                )
            )
            hash_parts = np.frombuffer(digests, "<i8").reshape(-1, 2).T
            yield {
                **dict(zip(_HASH_COLUMNS, hash_parts)),
                "doc_key": chunk["doc_key"].take(doc_indices[eligible]),
                "position": positions[eligible],
            }

    schema = f"hash_high bigint, hash_low bigint, doc_key {DOC_KEY_TYPE}, position int"
    return map_batches(documents.select(doc_key(), doc_text()), hash_lines, schema)


class _HashRuns:
    """Runs of consecutive rows with the same hash in a sorted batch."""

    def __init__(self, rows: pa.RecordBatch) -> None:
        hash_parts = [rows[name].to_numpy() for name in _HASH_COLUMNS]
        ids, text_hashes = rows["doc_key"].flatten()
        key_parts = [
            ids.is_null().to_numpy(zero_copy_only=False),
            ids.fill_null(0).to_numpy(),
            text_hashes.to_numpy(),
        ]
        is_start = run_starts(*hash_parts)
        self.starts = np.flatnonzero(is_start)
        self.of_row = np.cumsum(is_start) - 1
        self.documents = np.bincount(self.of_row[is_start | run_starts(*key_parts)])
        # Duplicate input rows produce duplicate positions, so every copy of the first occurrence is marked as first.
        occurrence_ids = np.cumsum(
            is_start | run_starts(*key_parts, rows["position"].to_numpy())
        )
        self.is_first = occurrence_ids == occurrence_ids[self.starts][self.of_row]
        self.first_hash, self.last_hash = (
            tuple(int(part[row]) for part in hash_parts) for row in (0, -1)
        )
        self.range = rows["range"][0].as_py()


def _find_boundary_duplicates(
    partitioned: DataFrame, min_documents: int
) -> dict[LineHash, int]:
    """Map each partition-boundary hash found in at least ``min_documents`` documents overall to its first partition.

    Only a partition's first and last hash can span partitions, so at most two rows per partition are collected.
    """

    def count_boundary_hashes(batches: Batches) -> Iterator[Columns]:
        counts: dict[LineHash, int] = {}
        last_row: list[pa.RecordBatch] = []
        for batch in batches:
            # Prepend the previous row, which is already counted, to detect a document that spans both batches.
            runs = _HashRuns(pa.concat_batches([*last_row, batch]))
            runs.documents[0] -= len(last_row)
            last_row = [batch.slice(len(batch) - 1)]
            for line_hash, n_docs in {
                runs.first_hash: runs.documents[0],
                runs.last_hash: runs.documents[-1],
            }.items():
                counts[line_hash] = counts.get(line_hash, 0) + int(n_docs)
            counts = {
                line_hash: counts[line_hash] for line_hash in (min(counts), max(counts))
            }
        for line_hash, n_docs in counts.items():
            yield {"line": [line_hash], "range": [runs.range], "documents": [n_docs]}

    totals, first_partitions = Counter(), {}
    for row in sorted(
        map_batches(
            partitioned,
            count_boundary_hashes,
            "line array<bigint>, range int, documents bigint",
        ).collect()
    ):
        totals[tuple(row.line)] += row.documents
        first_partitions.setdefault(tuple(row.line), row.range)
    return {
        line_hash: first_partitions[line_hash]
        for line_hash, n_docs in totals.items()
        if n_docs >= min_documents
    }


def _find_duplicate_lines(
    partitioned: DataFrame,
    boundary_duplicates: dict[LineHash, int],
    min_documents: int,
    keep_first: bool,
) -> DataFrame:
    """Return the lines to drop. Between batches, a task buffers only a trailing run still below ``min_documents``.

    If a batch ends with a first occurrence, that row is also buffered so its copies in the next batch are recognised.
    """

    def scan_partition(batches: Batches) -> Iterator[Columns]:
        buffered: list[pa.RecordBatch] = []
        duplicate_hash = None
        for batch in batches:
            rows = pa.concat_batches([*buffered, batch])
            runs = _HashRuns(rows)
            is_duplicate = runs.documents >= min_documents
            is_duplicate[0] |= (
                runs.first_hash == duplicate_hash
                or runs.first_hash in boundary_duplicates
            )
            is_duplicate[-1] |= runs.last_hash in boundary_duplicates
            keep_mask = runs.is_first & keep_first
            if (
                runs.first_hash == duplicate_hash and not buffered
            ) or boundary_duplicates.get(runs.first_hash, runs.range) < runs.range:
                keep_mask &= runs.of_row > 0
            dropped = rows.filter(is_duplicate[runs.of_row] & ~keep_mask)
            yield {"doc_key": dropped["doc_key"], "position": dropped["position"]}
            buffered, duplicate_hash = (
                ([], runs.last_hash)
                if is_duplicate[-1]
                else ([rows.slice(runs.starts[-1])], None)
            )
            if is_duplicate[-1] and keep_mask[-1]:
                buffered = [rows.slice(len(rows) - 1)]

    return map_batches(
        partitioned, scan_partition, f"doc_key {DOC_KEY_TYPE}, position int"
    )
