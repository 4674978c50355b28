"""Split texts into overlapping word passages for TF-IDF vectorisation over a benchmark's vocabulary."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from parcelstar.llm.batches import (
    Tokens,
    expand_runs,
    sizes_to_offsets,
    split_words,
    strings_from_utf8,
    utf8_bytes,
)

PASSAGE_WORDS = 32
_STRIDE = PASSAGE_WORDS // 2

# Lookup table that maps non-alphanumeric ASCII bytes to a space and leaves all other bytes unchanged.
_PUNCTUATION_TO_SPACE = np.array(
    [byte if byte > 127 or chr(byte).isalnum() else 32 for byte in range(256)], np.uint8
)


def split_normalized_words(texts: pa.Array) -> Tokens:
    """Split texts into lowercase tokens made up of Unicode letters, marks and digits."""
    data, offsets = utf8_bytes(
        pc.replace_substring_regex(pc.utf8_lower(texts), r"[^\x00-\x7F\pL\pM\pN]+", " ")
    )
    return split_words(strings_from_utf8(_PUNCTUATION_TO_SPACE[data], offsets))


class Passages(NamedTuple):
    """A batch of texts as term ids (``terms``), text offsets (``bounds``) and each passage's text index and start.

    A term id is a word's index in the vocabulary. The next two ids are reserved for out-of-vocabulary words (``other``)
    and padding (``other + 1``).
    """

    terms: np.ndarray
    bounds: np.ndarray
    texts: np.ndarray
    starts: np.ndarray
    other: int

    @classmethod
    def of(cls, texts: pa.Array, vocabulary: pa.Array) -> Passages:
        """Split texts into passages with 50% overlap, aligning the last passage with the end of its text.

        A text shorter than ``PASSAGE_WORDS`` becomes a single passage.
        """
        words, text_indices = split_normalized_words(texts)
        terms = pc.index_in(words, vocabulary).fill_null(len(vocabulary)).to_numpy()
        lengths = np.bincount(text_indices, minlength=len(texts))
        bounds = sizes_to_offsets(lengths)
        last_starts = np.maximum(lengths - PASSAGE_WORDS, 0)
        parent_indices, ordinals = expand_runs(
            np.where(lengths > 0, -(-last_starts // _STRIDE) + 1, 0)
        )
        starts = bounds[parent_indices] + np.minimum(
            ordinals * _STRIDE, last_starts[parent_indices]
        )
        return cls(terms, bounds, parent_indices, starts, len(vocabulary))

    def renumbered(self, term_mapping: np.ndarray) -> Passages:
        """Remap term ids to a vocabulary subset. The last entry of ``term_mapping`` is the new out-of-vocabulary id."""
        return self._replace(
            terms=term_mapping[self.terms], other=int(term_mapping[-1])
        )

    def around(self, passage_index: int, margin: int = 0) -> np.ndarray:
        """Return a passage's term ids with ``margin`` words of context on each side, clipped to its text."""
        text_start, text_end = self.bounds[self.texts[passage_index] :][:2]
        start = self.starts[passage_index]
        return self.terms[
            max(start - margin, text_start) : min(
                start + PASSAGE_WORDS + margin, text_end
            )
        ]

    def term_rows(self, selection: slice | np.ndarray = slice(None)) -> np.ndarray:
        """Return one padded row of term ids per selected passage, in word order."""
        positions = self.starts[selection, None] + np.arange(PASSAGE_WORDS)
        in_bounds = positions < self.bounds[self.texts[selection] + 1, None]
        return np.where(
            in_bounds, self.terms.take(positions, mode="clip"), self.other + 1
        )

    def term_sets(self, selection: slice | np.ndarray = slice(None)) -> np.ndarray:
        """Return one row per selected passage with in-vocabulary terms deduplicated (binary term frequency)."""
        rows = np.sort(self.term_rows(selection), axis=1)
        rows[:, 1:][(rows[:, 1:] == rows[:, :-1]) & (rows[:, 1:] < self.other)] = (
            self.other + 1
        )
        return rows
