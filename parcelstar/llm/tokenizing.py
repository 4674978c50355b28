"""Encode texts with a ``tokenizers`` file, at a fraction of the library's cost per word."""

from __future__ import annotations

import json
import os
import re
from collections.abc import Callable
from itertools import chain

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from parcelstar.llm.batches import (
    StringFunctionCache,
    byte_lengths,
    sizes_to_offsets,
    chunk_ranges,
    strings_from_utf8,
    utf8_bytes,
)

# Character pairs that the byte-level pre-tokenizer always splits between, or before, regardless of context.
_SPLIT_BETWEEN_PATTERN = re.compile(rb"[!-~][ \n]|[A-Za-z][.,;:!?]")
_SPLIT_BEFORE_PATTERN = re.compile(rb" [A-Za-z]")

# The library uses about 100 bytes of memory per token in a call.
_CALL_BYTES, _WORDS_PER_STRING = 64 << 10, 200

# Maps texts to their concatenated token ids and the offsets of each text in that array.
Encode = Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]


class TextEncoder:
    """Produces the same ids as the library for each full text, without added special tokens, padding or truncation.

    A byte-level BPE tokenizer never merges across pre-tokenizer boundaries. For such a tokenizer, texts are split into
    words here and the library encodes each distinct word once. Other tokenizers fall back to encoding the full texts.
    """

    def __init__(self, tokenizer_json: str) -> None:
        self._definition = tokenizer_json
        self._token_bytes = _token_bytes(json.loads(tokenizer_json))
        self._cut_between = _build_byte_pair_mask(_SPLIT_BETWEEN_PATTERN)
        self._cut_before = _build_byte_pair_mask(_SPLIT_BEFORE_PATTERN)

    def open(self) -> Encode:
        """Load the tokenizer for one task. It is single-threaded by default, since Spark gives each task one core."""
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_padding()
        tokenizer.no_truncation()
        if self._token_bytes is None:
            return lambda texts: _encode_unsplit(tokenizer, texts)
        encode_words = StringFunctionCache(
            lambda words: self._encode_words(tokenizer, words)
        )

        def encode(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
            data, text_offsets = utf8_bytes(texts)
            is_boundary = self._sure_cuts(data)
            is_boundary[text_offsets] = True
            word_offsets = np.flatnonzero(is_boundary)
            encoded = encode_words(strings_from_utf8(data, word_offsets))
            return (
                encoded.values.to_numpy(),
                encoded.offsets.to_numpy()[np.searchsorted(word_offsets, text_offsets)],
            )

        return encode

    def _encode_words(self, tokenizer: Tokenizer, words: pa.Array) -> pa.ListArray:
        """Return the token ids of each word.

        The library's cost is mostly per string, so words are concatenated wherever it is guaranteed to split them again.
        """
        data, word_offsets = utf8_bytes(words)
        must_split = ~self._sure_cuts(data)[word_offsets]
        must_split[::_WORDS_PER_STRING] = True
        ids, _ = _encode_unsplit(
            tokenizer, strings_from_utf8(data, word_offsets[must_split])
        )
        token_offsets = np.searchsorted(
            sizes_to_offsets(self._token_bytes[ids]), word_offsets
        )
        return pa.ListArray.from_arrays(token_offsets.astype(np.int32), ids)

    def _sure_cuts(self, data: np.ndarray) -> np.ndarray:
        is_boundary = np.zeros(len(data) + 1, bool)
        byte_pairs = data[:-1].astype(np.uint16) << 8 | data[1:]
        is_boundary[1:-1] = self._cut_between[byte_pairs]
        is_boundary[:-2] |= self._cut_before[byte_pairs]
        return is_boundary


def _build_byte_pair_mask(pattern: re.Pattern[bytes]) -> np.ndarray:
    return np.array(
        [bool(pattern.match(pair.to_bytes(2, "big"))) for pair in range(1 << 16)]
    )


def _encode_unsplit(
    tokenizer: Tokenizer, strings: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    id_chunks, lengths = [np.zeros(0, np.int32)], []
    for start, stop in chunk_ranges(byte_lengths(strings), _CALL_BYTES):
        encodings = tokenizer.encode_batch_fast(
            strings[start:stop].to_pylist(), add_special_tokens=False
        )
        ids = [encoding.ids for encoding in encodings]
        id_chunks.append(np.fromiter(chain.from_iterable(ids), np.int32))
        lengths += map(len, ids)
    return np.concatenate(id_chunks), sizes_to_offsets(np.array(lengths, np.int64))


def _token_bytes(config: dict) -> np.ndarray | None:
    """Return each token's byte length, indexed by id, or None if it is not safe to encode words independently."""
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    added_tokens = config["added_tokens"]
    is_plain_byte_bpe = (
        (model["type"], pre_tokenizer.get("type")) == ("BPE", "ByteLevel")
        and pre_tokenizer.get("use_regex", True)
        and not (config["normalizer"] or pre_tokenizer["add_prefix_space"])
        and not any(
            model.get(name)
            for name in ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
        )
        and all(character in model["vocab"] for character in ByteLevel.alphabet())
        and all(
            re.fullmatch(r"<[\w|/]+>", token["content"], re.ASCII)
            for token in added_tokens
        )
        and not any(
            token[name]
            for token in added_tokens
            for name in ("lstrip", "rstrip", "single_word")
        )
    )
    if not is_plain_byte_bpe:
        return None
    token_to_id = {
        **model["vocab"],
        **{token["content"]: token["id"] for token in added_tokens},
    }
    lengths = np.zeros(max(token_to_id.values()) + 1, np.int32)
    lengths[list(token_to_id.values())] = list(map(len, token_to_id))
    return lengths
