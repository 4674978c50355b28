"""Find all pairs of passages that share a word n-gram, using n-gram hashes."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from parcelstar.llm.batches import expand_runs
from parcelstar.llm.passages import PASSAGE_WORDS

# Passages overlap by half, so an n-gram of this length always fits within one. Longer n-grams match on their parts.
_MAX_NGRAM_LENGTH = PASSAGE_WORDS // 2 + 1
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_SLOT_BITS = 20


class QuoteLookup:
    """Hash index of the n-grams in ``term_rows``. ``ngram_lengths`` gives n for each passage; 0 skips the passage."""

    def __init__(
        self, term_rows: np.ndarray, padding_id: int, ngram_lengths: np.ndarray
    ) -> None:
        ngram_lengths = np.minimum(ngram_lengths, _MAX_NGRAM_LENGTH)
        entries = [np.zeros((0, 2), np.uint64)]
        self._lengths = set(ngram_lengths.tolist())
        for length, hashes in self._run_hashes(term_rows):
            rows, positions = np.nonzero(
                (ngram_lengths == length)[:, None]
                & (term_rows[:, length - 1 :] != padding_id)
            )
            entries.append(
                np.column_stack([hashes[rows, positions], rows.astype(np.uint64)])
            )
        hashes, passages = np.unique(np.concatenate(entries), axis=0).T
        self._hashes = hashes.copy()
        self._passages = passages.astype(int)
        # Prefilter: most corpus n-grams hash to an empty slot and can skip the binary search.
        self._is_taken = np.zeros(1 << _SLOT_BITS, bool)
        self._is_taken[_slots(self._hashes)] = True

    def pairs(self, term_rows: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield matching row and passage indexes. Hash collisions can cause false positives but not false negatives."""
        for _, hashes in self._run_hashes(term_rows):
            rows, positions = np.nonzero(self._is_taken[_slots(hashes)])
            starts, stops = (
                np.searchsorted(self._hashes, hashes[rows, positions], side)
                for side in ("left", "right")
            )
            ngram_indexes, match_offsets = expand_runs(stops - starts)
            yield rows[ngram_indexes], self._passages[
                starts[ngram_indexes] + match_offsets
            ]

    def _run_hashes(self, term_rows: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each indexed n-gram length with the n-gram hashes at every position of every row."""
        terms = term_rows.astype(np.uint64) + 1
        hashes = np.zeros((len(terms), PASSAGE_WORDS + 1), np.uint64)
        for length in range(1, max(self._lengths, default=0) + 1):
            hashes = (hashes[:, :-1] + terms[:, length - 1 :]) * _HASH_MULTIPLIER
            if length in self._lengths:
                yield length, hashes


def _slots(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> (64 - _SLOT_BITS)).view(np.int64)
