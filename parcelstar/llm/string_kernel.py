"""A gap-weighted subsequence kernel on words (Lodhi, Saunders, Shawe-Taylor, Cristianini and Watkins, JMLR 2002).

Each word is padded with boundary markers and represented as a vector of its three-character subsequences, whose
weights decay with every skipped character. Words are compared by these vectors, so similarity is robust to inserted
characters. Each gap is limited to two characters, which keeps the cost linear in the word length.

A short word retains few of its subsequences after several insertions. The kernel therefore has a second term, over
subsequences that match a whole landmark and span the word's first to last character, again decayed per skipped character.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import product
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from parcelstar.llm.batches import (
    byte_lengths,
    expand_runs,
    run_starts,
    chunk_ranges,
    utf8_bytes,
)

_MAX_GAP = 2
_MIN_WHOLE_LENGTH = 4
_CODE_POINT_BITS = 21
_KERNEL_CHUNK_BYTES = 8 << 10


class _SubsequenceVectors(NamedTuple):
    """L2-normalised sparse vectors, one per word, over the subsequences in ``distinct``."""

    distinct: np.ndarray
    words: np.ndarray
    indexes: np.ndarray
    weights: np.ndarray


class SubsequenceKernel:
    """Subsequence kernel between arbitrary words and a fixed set of landmark words.

    The first term uses ``decay`` and is normalised and raised to the power ``degree``, which suppresses words that
    share no more than a syllable. Whole-landmark matches rarely occur by chance, so ``whole_decay`` penalises gaps less.
    """

    def __init__(
        self,
        landmarks: list[str],
        decay: float = 0.9,
        degree: int = 3,
        whole_decay: float = 0.95,
    ) -> None:
        self.landmarks = landmarks
        self._decay = decay
        self._degree = degree
        self._whole_decay = whole_decay
        vectors = self._subsequences(pa.array(landmarks, pa.string()))
        order = np.argsort(codes := vectors.distinct[vectors.indexes])
        self._codes = codes[order]
        self._landmark_of = vectors.words[order]
        self._weights = vectors.weights[order]
        self._by_ends: dict[str, list[int]] = defaultdict(list)
        for index, landmark in enumerate(landmarks):
            if len(landmark) >= _MIN_WHOLE_LENGTH:
                self._by_ends[landmark[0] + landmark[-1]].append(index)
        self._spelled_in = np.zeros((len(landmarks), len(landmarks)), np.float32)
        for word_index, landmark_index, weight in self._spelled_landmarks(landmarks):
            self._spelled_in[landmark_index, word_index] = weight

    def matrix(self, words: pa.Array) -> np.ndarray:
        """Return the kernel matrix, with one row per word and one column per landmark."""
        return self.times(words, None)

    def times(self, words: pa.Array, factor: np.ndarray | None) -> np.ndarray:
        """Compute ``matrix(words) @ factor`` in chunks, without materializing the full matrix."""
        chunks = [
            words[start:stop]
            for start, stop in chunk_ranges(
                byte_lengths(words) + 2, _KERNEL_CHUNK_BYTES
            )
        ] or [words]
        blocks = map(self._block, chunks)
        return np.concatenate(
            [block if factor is None else block @ factor for block in blocks]
        )

    def _block(self, words: pa.Array) -> np.ndarray:
        vectors = self._subsequences(words)
        n_landmarks = len(self.landmarks)
        starts, stops = (
            np.searchsorted(self._codes, vectors.distinct, side)[vectors.indexes]
            for side in ("left", "right")
        )
        entries, match_offsets = expand_runs(stops - starts)
        matches = starts[entries] + match_offsets
        flat_indexes = vectors.words[entries] * n_landmarks + self._landmark_of[matches]
        cosines = np.bincount(
            flat_indexes,
            vectors.weights[entries] * self._weights[matches],
            len(words) * n_landmarks,
        )
        kernel_values = cosines = cosines.astype(np.float32).reshape(
            len(words), n_landmarks
        )
        for _ in range(1, self._degree):
            kernel_values = kernel_values * cosines
        for word_index, landmark_index, weight in self._spelled_landmarks(
            words.to_pylist()
        ):
            kernel_values[word_index] += weight * self._spelled_in[landmark_index]
        return kernel_values

    def _spelled_landmarks(self, words: list[str]) -> Iterator[tuple[int, int, float]]:
        """Yield (word index, landmark index, weight) where a word matches a landmark, allowing interior insertions."""
        for word_index, word in enumerate(words):
            for landmark_index in self._by_ends.get(word[:1] + word[-1:], ()):
                landmark, inner_chars = self.landmarks[landmark_index], iter(word[1:-1])
                if len(word) >= len(landmark) and all(
                    character in inner_chars for character in landmark[1:-1]
                ):
                    yield word_index, landmark_index, self._whole_decay ** (
                        len(word) - len(landmark)
                    )

    def _subsequences(self, words: pa.Array) -> _SubsequenceVectors:
        padded = pc.binary_join_element_wise(" ", words, " ", "")
        code_points = np.frombuffer(
            utf8_bytes(padded)[0].tobytes().decode().encode("utf-32-le"), "<u4"
        ).astype(np.int64)
        lengths = pc.utf8_length(padded).to_numpy()
        word_indexes, positions = expand_runs(lengths)
        chars_remaining = lengths[word_indexes] - positions - 1
        subsequences = []
        for first_gap, second_gap in product(range(_MAX_GAP + 1), repeat=2):
            second_offset = first_gap + 1
            third_offset = first_gap + second_gap + 2
            starts = np.flatnonzero(chars_remaining >= third_offset)
            codes = (
                code_points[starts] << _CODE_POINT_BITS
                | code_points[starts + second_offset]
            ) << _CODE_POINT_BITS
            subsequences.append(
                (
                    codes | code_points[starts + third_offset],
                    word_indexes[starts],
                    np.full(len(starts), self._decay ** (third_offset - 2)),
                )
            )
        codes, word_indexes, weights = map(np.concatenate, zip(*subsequences))
        encoded = pc.dictionary_encode(pa.array(codes))
        order = np.argsort(pairs := word_indexes << 32 | encoded.indices.to_numpy())
        is_run_start = run_starts(pairs := pairs[order])
        weights = np.bincount(np.cumsum(is_run_start) - 1, weights[order])
        pairs = pairs[is_run_start]
        word_indexes = pairs >> 32
        norms = np.sqrt(np.bincount(word_indexes, weights * weights))
        return _SubsequenceVectors(
            encoded.dictionary.to_numpy(),
            word_indexes,
            pairs & 0xFFFFFFFF,
            weights / norms[word_indexes],
        )
