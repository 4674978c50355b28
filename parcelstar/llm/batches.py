"""Vectorized, memory-bounded text processing on Arrow batches inside Spark tasks."""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Pickle this package by value so that executors need only its third-party dependencies installed.
cloudpickle.register_pickle_by_value(sys.modules[__package__])

# Text processing uses tens of times the input size in memory, so process this many bytes at a time.
CHUNK_BYTES = 1 << 20

# Default batch size, unless set in the session. The JVM and Python each hold several off-heap copies of a batch.
_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 5_900_000

Batches = Iterator[pa.RecordBatch]
Columns = dict[str, object]


def map_batches(
    df: DataFrame, transform: Callable[[Batches], Iterable[Columns]], schema: str
) -> DataFrame:
    """Run ``mapInArrow`` with a function that yields dicts of column name to list, NumPy array or Arrow array."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def to_arrow(values: object, data_type: pa.DataType) -> pa.Array:
        return (
            values.cast(data_type)
            if isinstance(values, pa.Array)
            else pa.array(values, data_type)
        )

    def process_partition(batches: Batches) -> Batches:
        for columns in transform(batches):
            yield pa.record_batch(
                [to_arrow(columns[field.name], field.type) for field in arrow_schema],
                schema=arrow_schema,
            )
        pa.default_memory_pool().release_unused()

    if df.sparkSession.conf.get(_BATCH_BYTES_SETTING, None) is None:
        df.sparkSession.conf.set(_BATCH_BYTES_SETTING, _BATCH_BYTES)
    return df.mapInArrow(process_partition, schema)


def split_batches(
    batches: Iterable[pa.RecordBatch],
    column: str = "text",
    max_bytes: int = CHUNK_BYTES,
) -> Batches:
    """Split batches so that each holds at most ``max_bytes`` of text. An oversized row stays whole in its own batch."""
    for batch in batches:
        for start, stop in chunk_ranges(byte_lengths(batch[column]), max_bytes):
            yield batch.slice(start, stop - start)


def chunk_ranges(sizes: np.ndarray, limit: int) -> Iterator[tuple[int, int]]:
    """Yield consecutive index ranges with a total size of at most ``limit``. An oversized item gets its own range."""
    ends, start = np.cumsum(sizes, dtype=np.int64), 0
    while start < len(sizes):
        stop = max(
            start + 1,
            int(np.searchsorted(ends, ends[start] - sizes[start] + limit, "right")),
        )
        yield start, stop
        start = stop


def byte_lengths(strings: pa.Array) -> np.ndarray:
    return pc.binary_length(strings).to_numpy()


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive run, followed by the end offset of the last run."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def expand_runs(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Expand run lengths into each element's run index and position within that run."""
    run_indices = np.repeat(np.arange(len(sizes)), sizes)
    return (
        run_indices,
        np.arange(len(run_indices)) - sizes_to_offsets(sizes)[run_indices],
    )


def run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return a mask of rows that differ from the previous row in any column. Always True for the first row."""
    is_run_start = np.ones(len(columns[0]), bool)
    is_run_start[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return is_run_start


def utf8_bytes(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the strings' concatenated UTF-8 bytes and their offsets, in the format of ``sizes_to_offsets``."""
    _, offsets_buffer, data_buffer = (
        large_strings := strings.cast(pa.large_string())
    ).buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[
        large_strings.offset : large_strings.offset + len(large_strings) + 1
    ]
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def strings_from_utf8(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a string array from UTF-8 bytes and offsets (the inverse of ``utf8_bytes``)."""
    return pa.StringArray.from_buffers(
        len(offsets) - 1, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)
    )


class Tokens(NamedTuple):
    """Flattened tokens from a batch of texts, in order, with the index of each token's source text."""

    values: pa.Array
    owners: np.ndarray

    @classmethod
    def of_lists(cls, lists: pa.Array) -> Tokens:
        return cls(
            lists.flatten(),
            np.repeat(np.arange(len(lists)), pc.list_value_length(lists).to_numpy()),
        )

    def without_empty(self) -> Tokens:
        non_empty = byte_lengths(self.values) > 0
        return (
            self
            if non_empty.all()
            else self._make((self.values.filter(non_empty), self.owners[non_empty]))
        )


def split_words(texts: pa.Array) -> Tokens:
    """Split texts on ASCII whitespace, dropping empty tokens."""
    return Tokens.of_lists(pc.ascii_split_whitespace(texts)).without_empty()


class StringFunctionCache:
    """Memoize an expensive string function per distinct input. The cache is cleared once it exceeds ``max_bytes``."""

    def __init__(
        self, compute: Callable[[pa.Array], pa.Array], max_bytes: int = 24 << 20
    ) -> None:
        self._compute = compute
        self._max_bytes = max_bytes
        self._keys = pa.array([], pa.string())
        self._values = compute(self._keys)

    def __call__(self, strings: pa.Array) -> pa.Array:
        if self._keys.nbytes + self._values.nbytes > self._max_bytes:
            self._keys, self._values = self._keys[:0], self._values[:0]
        num_cached = len(self._keys)
        encoded = pc.dictionary_encode(
            pa.concat_arrays([self._keys, strings.cast(pa.string())])
        )
        self._keys = encoded.dictionary
        self._values = pa.concat_arrays(
            [self._values, self._compute(self._keys[num_cached:])]
        )
        return self._values.take(encoded.indices[num_cached:])
