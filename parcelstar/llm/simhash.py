"""Near-duplicate detection with SimHash (Charikar, STOC 2002; Manku, Jain and Das Sarma, WWW 2007).

Texts are read once and never shuffled. Documents with the same fingerprint are collapsed into one node before
comparison, so a group of exact duplicates costs the same as a single document.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame

from parcelstar.functions.columns import alias_columns
from parcelstar.llm.batches import (
    Batches,
    Columns,
    split_batches,
    map_batches,
    sizes_to_offsets,
    split_words,
)
from parcelstar.llm.documents import (
    DOC_KEY_TYPE,
    doc_key,
    doc_text,
    select_distinct_documents,
)
from parcelstar.llm.hamming import find_hamming_edges
from parcelstar.operators.components import with_component
from parcelstar.operators.salting import salted_lookup
from parcelstar.scratch import materialize_as_parquet

_SEED = 42
_BITS_OF_BYTE = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
).astype(float)


def near_duplicate_groups(
    documents: DataFrame,
    shingle_words: int = 3,
    radius: int = 2,
    max_bucket: int = 4096,
) -> DataFrame:
    """Return each row's ``doc_key``, ``fingerprint`` and ``first_key``, the key of the first document in its group.

    A group is a connected component of the graph linking fingerprints within Hamming distance ``radius``. Its first
    document has the smallest id, with NULL ids last. Texts without words have fingerprint zero and are matched like
    any other. Duplicate rows are preserved.
    """
    fingerprints = materialize_as_parquet(
        compute_fingerprints(documents, shingle_words)
    )
    min_key_expr = "min(struct(doc_key.doc_id IS NULL AS unnamed, doc_key))"
    nodes = materialize_as_parquet(
        fingerprints.groupBy("fingerprint").agg(
            *alias_columns(first=min_key_expr, documents="count(*)")
        )
    )
    edges = materialize_as_parquet(
        find_hamming_edges(nodes, radius, max_bucket).distinct()
    )
    nodes = materialize_as_parquet(with_component(nodes, "fingerprint", edges))
    groups = materialize_as_parquet(
        nodes.groupBy("component").agg(
            *alias_columns(first_key="min(first).doc_key", size="count(*)")
        )
    )
    labeled_nodes = materialize_as_parquet(
        salted_lookup(nodes.drop("first"), groups, ["component"], "size", "fingerprint")
    )
    return salted_lookup(
        fingerprints,
        labeled_nodes.drop("component"),
        ["fingerprint"],
        "documents",
        "doc_key",
    )


def drop_near_duplicates(documents: DataFrame, **options: int) -> DataFrame:
    """Keep only the first row of each group from ``near_duplicate_groups``, with all its columns."""
    groups = near_duplicate_groups(documents, **options)
    return select_distinct_documents(documents, groups.where("doc_key = first_key"))


def compute_fingerprints(documents: DataFrame, shingle_words: int = 3) -> DataFrame:
    """Return ``doc_key`` and ``fingerprint``, a bigint with the bits set in over half of the shingles' XXH64 hashes.

    Shingles are ASCII-lowercased, space-joined word n-grams, including duplicates. A text with fewer than
    ``shingle_words`` words forms a single shingle.
    """

    def hash_texts(batches: Batches) -> Iterator[Columns]:
        for chunk in split_batches(batches):
            yield {
                "doc_key": chunk["doc_key"],
                "fingerprint": _simhash(chunk["text"], shingle_words),
            }

    rows = documents.select(doc_key(), doc_text())
    return map_batches(rows, hash_texts, f"doc_key {DOC_KEY_TYPE}, fingerprint bigint")


def _simhash(texts: pa.Array, shingle_words: int) -> np.ndarray:
    shingles, text_indexes = _shingles(texts, shingle_words)
    encoded = shingles.cast(pa.binary()).to_numpy(zero_copy_only=False)
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, encoded, repeat(_SEED)), "<u8", len(encoded)
    )
    thresholds = np.bincount(text_indexes, minlength=len(texts))[:, None] / 2
    bin_offsets = text_indexes * 256
    # Building a histogram of byte values first takes an eighth as many passes as counting each bit.
    majority_bits = [
        np.bincount(bin_offsets + byte_column, minlength=len(texts) * 256).reshape(
            -1, 256
        )
        @ _BITS_OF_BYTE
        > thresholds
        for byte_column in hashes.view(np.uint8).reshape(-1, 8).T
    ]
    return (
        np.packbits(np.hstack(majority_bits), axis=1, bitorder="little")
        .view("<i8")
        .ravel()
    )


def _shingles(texts: pa.Array, shingle_words: int) -> tuple[pa.Array, np.ndarray]:
    words, text_indexes = split_words(pc.ascii_lower(texts.cast(pa.string())))
    n_ngrams = max(len(words) - shingle_words + 1, 0)
    ngrams = pc.binary_join_element_wise(
        *(words[shift : shift + n_ngrams] for shift in range(shingle_words)), " "
    )
    in_same_text = text_indexes[:n_ngrams] == text_indexes[shingle_words - 1 :]
    word_counts = np.bincount(text_indexes, minlength=len(texts))
    short_indexes = np.flatnonzero((word_counts > 0) & (word_counts < shingle_words))
    short_shingles = pc.binary_join(
        pa.ListArray.from_arrays(
            sizes_to_offsets(word_counts).astype(np.int32), words
        ).take(short_indexes),
        " ",
    )
    return pa.concat_arrays(
        [ngrams.filter(in_same_text), short_shingles]
    ), np.concatenate([text_indexes[:n_ngrams][in_same_text], short_indexes])
