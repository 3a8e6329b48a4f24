"""Encode texts with a byte-level BPE tokenizer, caching the result for each distinct pre-token.

Such a tokenizer splits text into pre-tokens with a fixed regex and encodes each independently.
``pre_tokenize`` applies only the splits that can be determined from two adjacent characters. Pieces
that the regex would split further go through the tokenizer's own pre-tokenizer when encoded, so
the token ids are identical to those from encoding the whole text.
"""

from __future__ import annotations

import json
import re
from functools import lru_cache
from itertools import chain

import numpy as np
from tokenizers import Tokenizer

from quayside.llm.kernels.arrays import (
    RaggedArray,
    SlotTable,
    counts_to_offsets,
    concat_ranges,
)
from quayside.llm.kernels.text import NON_WHITESPACE, TextSlices, TextBatch, byte_class

_ASCII_ALPHANUMERIC = byte_class(rb"[0-9A-Za-z]")
_PUNCTUATION = byte_class(rb"[.,;:!?]")
# The UTF-8 leading bytes of all Unicode whitespace characters, and of control characters.
_MAYBE_WHITESPACE = np.frombuffer(byte_class(rb"[\x00-\x20\xC2\xE1-\xE3]"), bool)
# An optional space followed by Latin-1 letters is always a single pre-token.
_PLAIN_WORD = re.compile(rb" ?(?:[A-Za-z]++|\xC3[\x80-\x96\x98-\xB6\xB8-\xBF])++")

# A byte-level vocabulary maps non-printable Latin-1 bytes to consecutive code points from U+0100.
_UNPRINTABLE = [*range(0x21), *range(0x7F, 0xA1), 0xAD]
_BYTE_TO_CODE_POINT = [
    0x100 + _UNPRINTABLE.index(b) if b in _UNPRINTABLE else b for b in range(256)
]


def validate_tokenizer_definition(definition: str) -> None:
    """Raise ``ValueError`` if ``pre_tokenize`` could split text incorrectly for this tokenizer."""
    config = json.loads(definition)
    pre_tokenizer = config.get("pre_tokenizer") or {}
    is_supported = (
        config.get("normalizer") is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and not config["model"].get("dropout")
    )
    for token in config.get("added_tokens", []):
        never_split = re.fullmatch(r"[<\[][^\s.,;:!?]*", token["content"])
        is_supported = (
            is_supported
            and never_split
            and not (token["lstrip"] or token["rstrip"] or token["single_word"])
        )
    if not is_supported:
        raise ValueError(
            "the tokenizer is no byte-level BPE with the standard split pattern"
        )


def pre_tokenize(texts: TextBatch) -> TextSlices:
    """Split texts where whitespace begins and before punctuation that follows a letter or digit."""
    codes = texts.codes
    is_non_whitespace = texts.flags(NON_WHITESPACE)
    whitespace_starts = (
        np.flatnonzero(is_non_whitespace[:-1] & ~is_non_whitespace[1:]) + 1
    )
    prev_char_starts = whitespace_starts - 1
    for _ in range(3):
        prev_char_starts -= (codes[prev_char_starts] >> 6 == 2) & (prev_char_starts > 0)
    is_boundary = np.zeros(len(codes) + 1, bool)
    is_boundary[1:-1] = (
        texts.flags(_ASCII_ALPHANUMERIC)[:-1] & texts.flags(_PUNCTUATION)[1:]
    )
    is_boundary[whitespace_starts[~_MAYBE_WHITESPACE[codes[prev_char_starts]]]] = True
    is_boundary[texts.bounds] = True
    boundaries = np.flatnonzero(is_boundary)
    return texts.slices(boundaries[:-1], boundaries[1:])


class CachedEncoder:
    """A tokenizer wrapper with a fixed-size cache that is cleared when full."""

    def __init__(
        self, definition: str, slot_bits: int = 21, capacity: int = 1 << 23
    ) -> None:
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self._merge = self.tokenizer.model.tokenize
        self._slot_bits = slot_bits
        self._capacity = capacity
        self._start_afresh(capacity)

    def encode(self, texts: TextBatch) -> RaggedArray:
        """Return the token ids of each text."""
        pieces = pre_tokenize(texts)
        keys = pieces.hashes().values
        starts, lengths = self._locate(pieces, keys, np.arange(len(keys)))
        return RaggedArray(
            self._ids[concat_ranges(starts, lengths)],
            counts_to_offsets(lengths)[pieces.bounds],
        )

    def lengths(
        self, pieces: TextSlices, keys: np.ndarray, indices: np.ndarray
    ) -> np.ndarray:
        """Return the token counts of the pieces at ``indices``, given the hashes of all pieces."""
        return self._locate(pieces, keys[indices], indices)[1]

    def _locate(
        self, pieces: TextSlices, keys: np.ndarray, indices: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the selected pieces' cache offsets and token counts, caching any misses first."""
        if self._used + len(pieces.data) > len(self._ids):
            self._start_afresh(max(self._capacity, len(pieces.data)))
        locations, is_hit = self._places.get(keys)
        misses = np.flatnonzero(~is_hit)
        new_keys, first_indices, inverse = np.unique(
            keys[misses], return_index=True, return_inverse=True
        )
        encoded = list(
            map(self._encode_piece, pieces.contents(indices[misses[first_indices]]))
        )
        offsets = self._used + counts_to_offsets(
            np.fromiter(map(len, encoded), np.int64)
        )
        self._ids[self._used : offsets[-1]] = np.fromiter(
            chain.from_iterable(encoded), np.uint32
        )
        self._used = int(offsets[-1])
        new_locations = offsets[:-1] << 32 | np.diff(offsets)
        self._places.put(new_keys, new_locations)
        locations[misses] = new_locations[inverse]
        return locations >> 32, locations & 0xFFFFFFFF

    def _encode_piece(self, piece: bytes) -> list[int]:
        if _PLAIN_WORD.fullmatch(piece):
            return [
                token.id
                for token in self._merge(
                    piece.decode("latin-1").translate(_BYTE_TO_CODE_POINT)
                )
            ]
        return self.tokenizer.encode(
            piece.decode(errors="replace"), add_special_tokens=False
        ).ids

    def _start_afresh(self, capacity: int) -> None:
        self._places = SlotTable(self._slot_bits, np.int64)
        self._ids = np.empty(capacity, np.uint32)
        self._used = 0


@lru_cache(maxsize=1)
def worker_encoder(definition: str) -> CachedEncoder:
    """Return this process's encoder. Spark reuses Python workers, so its cache persists across tasks."""
    return CachedEncoder(definition)
